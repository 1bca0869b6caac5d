import gzip
import os

from adfreq.schema import LOG_FIELDS
from adfreq.sources.ad_log import classify_log_lines, parse_log_lines, read_ad_log

N = len(LOG_FIELDS)


def line(*fields: str) -> str:
    return "\t".join(fields)


def full(campaign: str = "7", guid: str = "g", ad: str = "AD1", site: str = "s", url: str = "u") -> list[str]:
    return [campaign, guid, "2026-02-01 00:00:00", ad, site, url] + ["x"] * (N - 6)


def parse(spark, lines: list[str]):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    return parse_log_lines(df).collect()


def test_comment_blank_and_tab_lines(spark):
    rows = parse(spark, ["#Version: 1.0", "", "   ", "\t", " #not a comment", line(*full())])
    assert len(rows) == 3
    assert all(v is None for v in rows[0])           # a lone tab: all-null row
    assert rows[1].campaign_id is None and rows[1].guid is None
    assert rows[2].campaign_id == 7 and rows[2].ad_server_cd == "x"


def test_short_long_and_repeated_lines(spark):
    short = line("1", "g", "t")
    long = line(*(full() + ["extra", "more"]))
    rows = parse(spark, [short, long, long])
    assert rows[0].timestamp == "t" and rows[0].ad_id is None and rows[0].ad_server_cd is None
    assert rows[1].ad_server_cd == "x" and rows[1] == rows[2]


def test_campaign_id_rules(spark):
    values = ["12", "-3", "+5", " 7", "1.5", "0x1F", "2147483647", "2147483648", "-2147483648", "", "007"]
    rows = parse(spark, [line(*full(campaign=v)) for v in values])
    assert [r.campaign_id for r in rows] == [12, -3, None, None, None, None, 2147483647, None,
                                             -2147483648, None, 7]


def test_quotes_empty_fields_and_spaces(spark):
    fields = full()
    fields[10] = '"left\tright"'
    fields[12] = '""'
    fields[13] = ' padded '
    fields[31] = 'https://q.example/s?q="deal"'
    fields[32] = "-"
    rows = parse(spark, [line(*fields)])
    r = rows[0]
    assert r.custom_1 == "left\tright" and r.custom_2 == "x"
    assert r.custom_3 is None and r.custom_4 == " padded "
    assert r.referrer == 'https://q.example/s?q="deal"' and r.user_agent == "-"


def test_unclosed_quote_takes_rest_of_line(spark):
    fields = full()
    fields[10] = '"A'
    rows = parse(spark, [line(*fields)])
    assert rows[0].custom_1 == "A\t" + "\t".join(fields[11:])
    assert rows[0].custom_2 is None and rows[0].ad_server_cd is None


def test_backslash_before_a_quote_is_ordinary(spark):
    fields = full()
    fields[10] = '"C:\\maps\\"'
    r = parse(spark, [line(*fields)])[0]
    assert r.custom_1 == "C:\\maps\\" and r.custom_2 == "x" and r.ad_server_cd == "x"


def test_only_one_final_carriage_return_goes(spark):
    rows = parse(spark, [line(*full()) + "\r", line(*full()) + "\r\r"])
    assert [r.ad_server_cd for r in rows] == ["x", "x\r"]


def test_crlf_lines_and_folder_reading(spark, scratch):
    body = [line(*full(guid=f"g{i}")) for i in range(3)]
    with open(os.path.join(scratch, "ad_data.1.log"), "w", newline="") as f:
        f.write("#Fields: made-up header\r\n" + "\r\n".join(body) + "\r\n")
    with gzip.open(os.path.join(scratch, "ad_data.2.log.gz"), "wt") as f:
        f.write("\n".join(body[:2]) + "\n")
    with open(os.path.join(scratch, "_ignored.log"), "w") as f:
        f.write(body[0] + "\n")
    with open(os.path.join(scratch, ".hidden.log"), "w") as f:
        f.write(body[0] + "\n")
    os.makedirs(os.path.join(scratch, "archive"))
    with open(os.path.join(scratch, "archive", "ad_data.0.log"), "w") as f:
        f.write(body[0] + "\n")
    rows = read_ad_log(spark, scratch).collect()
    assert sorted(r.guid for r in rows) == ["g0", "g0", "g1", "g1", "g2"]
    assert all(r.ad_server_cd == "x" for r in rows)


def test_classify_lines(spark):
    raw = ["#c", "", "  ", " #x", line(*full()), line(*full()) + "\r", "1\t2", line(*(full() + ["e"])),
           line(*full(url='a"b')), line(*full(campaign="n/a")), line(*full(campaign=""))]
    df = spark.createDataFrame([(i, "f", i, s) for i, s in enumerate(raw)],
                               "line_id long, file_name string, line_no long, line string")
    got = [(r.kind, r.field_count, r.problem) for r in classify_log_lines(df).orderBy("line_id").collect()]
    assert got == [
        ("comment", None, None), ("blank", None, None), ("blank", None, None), ("data", 1, "short"),
        ("data", N, None), ("data", N, None), ("data", 2, "short"), ("data", N + 1, "long"),
        ("data", N, "quote"), ("data", N, "bad_campaign_id"), ("data", N, None),
    ]
