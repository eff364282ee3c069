WITH typed AS ({typed})
SELECT to_json({{'user': "user", 'card': card, 'year': "year", 'month': "month", 'day': "day",
  'time': "time", 'amount': amount, 'use_chip': use_chip, 'merchant_name': merchant_name,
  'merchant_city': merchant_city, 'merchant_state': merchant_state, 'zip': zip, 'mcc': mcc,
  'errors': errors, 'is_fraud': is_fraud}})::VARCHAR AS msg_value
FROM typed
