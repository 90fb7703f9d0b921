"""A small hand-made book whose features were worked out by hand from the definitions.

Made up for the tests: eight snapshots over four buckets of two stocks, with one one-row
bucket and a carry of the level-1 quotes across buckets of stock 0.
"""

from tickvol.sources.schemas import BOOK_SCHEMA

# seq, stock_id, time_id, seconds_in_bucket, bid_price1, ask_price1, bid_price2, ask_price2,
# bid_size1, ask_size1, bid_size2, ask_size2
GOLDEN_ROWS = [
    (0, 0, 0, 0, 99, 101, 98, 103, 10, 10, 20, 20),
    (1, 0, 0, 3, 100, 102, 99, 104, 30, 10, 10, 50),
    (2, 0, 0, 7, 98, 101, 97, 102, 10, 40, 20, 10),
    (3, 0, 5, 0, 109, 111, 108, 112, 20, 20, 10, 30),
    (4, 0, 5, 4, 110, 113, 109, 114, 10, 30, 40, 10),
    (5, 0, 11, 2, 104, 106, 103, 108, 5, 15, 10, 10),
    (6, 1, 5, 0, 49, 51, 48, 52, 10, 10, 10, 10),
    (7, 1, 5, 1, 49, 51, 48, 52, 10, 10, 10, 10),
]

# seq -> wap1 (level mean), wap2 (pooled), bas, return of wap2, quote change of bid_price1
GOLDEN_PER_ROW = {
    0: (100.25, 100.33333333, 0.02020202, None, None),
    1: (100.66666667, 100.5, 0.02, 0.00165975, 0.01005034),
    2: (99.46666667, 99.25, 0.03061224, -0.01251581, -0.02020271),
    3: (109.5, 109.5, 0.01834862, None, 0.1063804),
    4: (111.875, 112.0, 0.02727273, 0.02257432, 0.00913248),
    5: (105.0, 105.0, 0.01923077, None, -0.05608947),
    6: (50.0, 50.0, 0.04081633, None, None),
    7: (50.0, 50.0, 0.04081633, 0.0, 0.0),
}

NAIVE = {"0-0": 0.01262538, "0-5": 0.02257432, "1-5": 0.0}
BLENDED = {"0-0": 0.01266365, "0-5": 0.02190431, "1-5": 0.0}

# (stock_id, time_id) -> the nine features in model order
FEATURES = {
    (0, 0): (0.01268916, 0.02360476, 0.01262538, 0.02256454, 0.01393325, 1.5536724, 1.38629436, 0.04124774, 1.76883041),
    (0, 5): (0.02145763, 0.02281068, 0.02257432, 0.10677168, 0.09608373, 0.98025814, 0.80302862, 0.03247472, 1.09861229),
    (0, 11): (0.0, 0.01923077, 0.0, 0.05608947, 0.06394872, 0.69314718, 0.69314718, 0.01904819, 1.09861229),
    (1, 5): (0.0, 0.04081633, 0.0, 0.0, 0.0, 0.0, 0.0, 0.05657609, 0.0),
}


def book_rows(rows=GOLDEN_ROWS):
    """Rows in the book's column order (seq last), with doubles and longs typed."""
    out = []
    for seq, s, t, sec, bp1, ap1, bp2, ap2, bs1, as1, bs2, as2 in rows:
        out.append(
            (
                s,
                t,
                sec,
                None if bp1 is None else float(bp1),
                None if ap1 is None else float(ap1),
                None if bp2 is None else float(bp2),
                None if ap2 is None else float(ap2),
                bs1,
                as1,
                bs2,
                as2,
                seq,
            )
        )
    return out


def golden_book(spark, rows=GOLDEN_ROWS):
    return spark.createDataFrame(book_rows(rows), BOOK_SCHEMA)
