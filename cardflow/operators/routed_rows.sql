WITH typed AS ({typed}), r AS ({rate})
SELECT CASE is_fraud WHEN 'No' THEN 'data' ELSE 'fraud' END AS store,
  "user", card, "year", "month", "day",
  CASE WHEN length("time") = 5 THEN "time" || ':00' ELSE "time" END AS "time",
  amount, use_chip, merchant_name, merchant_city, merchant_state, zip, mcc, errors, is_fraud,
  CASE WHEN "year" BETWEEN 1 AND 9999 THEN TRY_CAST(printf('%04d-%02d-%02d', "year", "month", "day") AS DATE) END
    AS transaction_date,
  amount * (SELECT rate FROM r) AS amount_vnd
FROM typed WHERE is_fraud IN ('No', 'Yes')
