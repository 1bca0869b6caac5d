from pyspark.sql import functions as F

from adfreq.functions.guid import guid_reason, is_valid_guid, lower_hex

# (value, kept, reason) - a made-up GUID in each shape the test covers.
CASES = [
    ("310183a5-2a76-4742-a2f7-52c5faa605d5", True, "valid"),
    ("unsupported", False, "placeholder"),
    ("-", False, "placeholder"),
    ("ABCDEF01-2345-6789-ABCD-EF0123456789", True, "valid"),
    ("00000000-0000-0000-0000-000000000000", True, "valid"),
    (None, False, "null"),
    ("", False, "empty"),
    ("abcdef0123456789abcdef0123456789", False, "malformed"),
    ("{abcdef01-2345-6789-abcd-ef0123456789}", False, "malformed"),
    (" abcdef01-2345-6789-abcd-ef0123456789", False, "malformed"),
    ("abcdef01-2345-6789-abcd-ef0123456789 ", False, "malformed"),
    ("gbcdef01-2345-6789-abcd-ef0123456789", False, "malformed"),
    ("abcdef01-2345-6789-abcd-ef012345678", False, "malformed"),
    ("abcdef01-2345-6789-abcd-ef01234567890", False, "malformed"),
    ("abcdef01-2345-6789-abcd-ef0123456789\n", False, "malformed"),
    ("abcdef01-2345-6789-abcd-ef0123456789\r", False, "malformed"),
    ("\nabcdef01-2345-6789-abcd-ef0123456789", False, "malformed"),
]


def test_guid_test_and_reasons(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in CASES], "guid string")
    got = df.select("guid", is_valid_guid("guid").alias("ok"), guid_reason("guid").alias("why")).collect()
    assert [(r.ok, r.why) for r in got] == [(k, w) for _, k, w in CASES]


def test_lower_hex_only_touches_a_to_f(spark):
    df = spark.createDataFrame([("ABCDEF-GHIJ",)], "guid string")
    assert df.select(lower_hex("guid")).first()[0] == "abcdef-GHIJ"


def test_valid_rows_unchanged_when_other_hex_is_recased(spark):
    # Re-casing the hex letters of valid GUIDs keeps every row valid.
    df = spark.createDataFrame([(v,) for v, k, _ in CASES if k], "guid string")
    swapped = df.select(F.upper("guid").alias("guid")).union(df.select(F.lower("guid").alias("guid")))
    assert swapped.where(~is_valid_guid("guid")).count() == 0
