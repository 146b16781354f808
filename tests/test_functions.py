"""Column expressions on hand-written values."""

from pyspark.sql import functions as F

from audiolake.functions import columns


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_path_stem_cases(spark):
    values = ["a/b.tar.gz", ".hidden", "x", "a/b.wav/", None, "/", "./.", "a.", "..", "dir/ü.WAV"]
    got = _one(spark, columns.path_stem(F.col("v")), [(v,) for v in values], "v string")
    assert got == ["b.tar", ".hidden", "x", "b", None, "", "", "a.", "..", "ü"]


def test_storage_name_and_mode(spark):
    rows = [("mozilla-foundation/common_voice_11_0", "main", None, "train"),
            ("mozilla-foundation/common_voice_11_0", "main", "ms", "train"),
            ("a-b/c", "main", "", "train")]
    df = spark.createDataFrame(rows, "hf_id string, revision string, subset string, split string")
    out = df.select(columns.storage_name(F.col("hf_id"), F.col("revision"), F.col("subset"),
                                         F.col("split")).alias("k"),
                    columns.download_mode(F.col("subset")).alias("m")).collect()
    assert [(r.k, r.m) for r in out] == [
        ("mozilla-foundation__common_voice_11_0__rev_main", "full"),
        ("mozilla-foundation__common_voice_11_0__subset_ms__split_train__rev_main", "specific"),
        ("a-b__c__subset___split_train__rev_main", "specific"),
    ]


def test_gib_label_rounds_half_even(spark):
    gib = 1 << 30
    sizes = [None, 0, gib * 3 // 2, gib // 8, int(gib * 0.125) + 1]
    got = _one(spark, columns.gib_label(F.col("b")), [(s,) for s in sizes], "b bigint")
    assert got == ["N/A", "N/A", "1.50 GB", "0.12 GB", "0.13 GB"]


def test_eta_example(spark):
    # 10,000 of 45,000 rows after 5,000 seconds.
    df = spark.createDataFrame([(10_000, 45_000, 5_000.0)], "done bigint, total bigint, el double")
    eta = (F.col("total") - F.col("done")) / (F.col("done") / F.col("el"))
    row = df.select(columns.percent_complete(F.col("done"), F.col("total")).alias("p"),
                    columns.format_eta(eta).alias("eta")).first()
    assert round(row.p, 1) == 22.2
    assert row.eta == "4h 51m"
    assert _one(spark, columns.format_eta(F.col("s")), [(None,)], "s double") == ["Unknown"]


def test_subset_names_odd_cards(spark):
    cards = [
        '{"configs": [{"config_name": "en"}, {"config_name": ""}, {"data_files": "x"}, '
        '{"config_name": null}, {"config_name": "Ms"}]}',
        '{"configs": [{"config_name": "en"}',
        None,
        '{"license": "mit"}',
        '{"configs": "en"}',
        "[1, 2]",
    ]
    got = _one(spark, columns.subset_names(F.col("c")), [(c,) for c in cards], "c string")
    assert got == [["en", "Ms"], [], [], [], [], []]


def test_strip_and_blank(spark):
    values = ["  a/b \t", "　x\n", "   ", None, ""]
    stripped = _one(spark, columns.strip_ws(F.col("v")), [(v,) for v in values], "v string")
    assert stripped == ["a/b", "x", "", None, ""]
    blank = _one(spark, columns.is_blank(F.col("v")), [(v,) for v in values], "v string")
    assert blank == [False, False, True, True, True]
