import datetime as dt
from decimal import Decimal

from comtam.functions import (
    business_date,
    date_key,
    epoch_micros_to_timestamp,
    mask_phone,
    normalize_phone,
    string_to_decimal,
    surrogate_key,
)

# Hand-typed phone numbers (made up for the test) with their normalised and
# masked forms.
PHONES = [
    ("+84 91 234 5678", "0912345678", "091****678"),
    ("(024) 3825-1234", "02438251234", "024****234"),
    ("+84 0912345678", "00912345678", "009****678"),
    ("091.234.5678", "091.234.5678", "091****678"),
    ("0984123456", "0984123456", "098****456"),
    ("12345", "12345", "123****345"),
    ("", "", "****"),
    (None, None, None),
]


def test_phone_normalise_and_mask(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PHONES], "phone string")
    out = df.select(normalize_phone("phone").alias("n"), mask_phone(normalize_phone("phone")).alias("m")).collect()
    assert [(r.n, r.m) for r in out] == [(n, m) for _, n, m in PHONES]


def test_epoch_micros_and_decimals(spark):
    df = spark.createDataFrame([("1709287200123456", "12.5"), ("oops", "abc"), (None, "12345678901"), ("1", "1.2e5")], "t string, m string")
    out = df.select(epoch_micros_to_timestamp("t").alias("t"), string_to_decimal("m", 10).alias("m")).collect()
    assert out[0].t == dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
    assert out[1].t is None and out[2].t is None
    assert [r.m for r in out] == [Decimal(13), None, None, Decimal(120000)]


def test_surrogate_key_matches_known_hash(spark):
    df = spark.createDataFrame([(7, dt.datetime(2024, 3, 1, 10, 0, 0))], "id long, ts timestamp")
    assert df.select(surrogate_key("id", "ts")).first()[0] == "f6f584c2cc7bac3e98d76673a8b2ee18"


def test_surrogate_key_trims_fraction(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 1, 10, 0, 0, 120000))], "id long, ts timestamp")
    import hashlib

    assert df.select(surrogate_key("id", "ts")).first()[0] == hashlib.md5(b"1|2024-03-01 10:00:00.12").hexdigest()


def test_business_date_rolls_at_17_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 16, 59, 59),), (dt.datetime(2024, 3, 1, 17, 0, 0),)], "ts timestamp")
    assert [r[0] for r in df.select(business_date("ts")).collect()] == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def test_date_key(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 7, 23, 59),)], "ts timestamp")
    assert df.select(date_key("ts")).first()[0] == 20240507
