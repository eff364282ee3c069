import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(got, want, rel=1e-9):
    """The two row lists hold the same rows in any order; doubles compare within ``rel``."""
    got = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    want = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for x, y in zip(g, w):
            if isinstance(x, float) and isinstance(y, (int, float)) and not isinstance(y, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert x == y, (g, w)


def rows(df):
    return [tuple(r) for r in df.collect()]
