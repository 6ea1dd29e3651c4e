"""Readers and sinks: NA tokens, CSV round trips, versioned publishing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from touchcredit.functions.numbers import positive_number
from touchcredit.operators import normalize
from touchcredit.plans import marts, queries
from touchcredit.sources import exports, sinks
from touchcredit.sources.tables import ad_spend, web_events
from tests.conftest import normalized_rows, sf_dir


def test_csv_round_trip_keeps_events(spark):
    events = web_events(spark, sf_dir("odd"))
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "events")
    sinks.write_csv(events, folder)
    back = exports.read_canonical_csv(spark, folder, "events")
    # Text NA tokens in the data would be read back as NULL, like any CSV reader with pandas defaults.
    tokens = set(exports_tokens())
    want = events.select(*[F.when(~F.col(c).cast("string").isin(*tokens), F.col(c)).alias(c)
                           if t == "string" else F.col(c) for c, t in events.dtypes])
    assert normalized_rows(back.collect()) == normalized_rows(want.collect())


def exports_tokens():
    from touchcredit.functions.text import NA_TOKENS
    return NA_TOKENS


def test_export_csv_with_quotes_and_tokens(spark):
    # Made-up export rows for the test: a doubled quote, NA tokens and padding.
    text = ('CustomerID,CampaignChannel,AdvertisingPlatform,CampaignType,EmailOpens,EmailClicks,Conversion\n'
            '9,YouTube,x,"Influencer/Social",0,0,0\n'
            '10," Instagram ",x,Awareness,3,0,yes\n'
            'NA,"Say ""hi""",N/A,,0,2,null\n')
    folder = tempfile.mkdtemp(prefix="export-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    df = exports.read_event_export(spark, path)
    rows = {r.CampaignType: r for r in df.collect()}
    assert rows["Awareness"].CampaignChannel == " Instagram "
    odd = rows[None]
    assert odd.CustomerID is None and odd.AdvertisingPlatform is None and odd.Conversion is None
    assert odd.CampaignChannel == 'Say "hi"'
    assert df.columns[:4] == ["CustomerID", "Age", "Gender", "Income"]


def test_golden_export_normalisation(spark):
    # Made-up export rows (digests below computed independently with hashlib).
    rows = [("9", "YouTube", "x", "Influencer/Social", "0", "0", "0"),
            ("10", " Instagram ", "x", "Awareness", "3", "0", "yes"),
            ("2", None, "Organic", None, "0", "2", "0"),
            ("11", "Website", "x", "Email Blast", "abc", None, "1.0")]
    df = spark.createDataFrame(rows, "CustomerID string, CampaignChannel string, AdvertisingPlatform string, "
                                     "CampaignType string, EmailOpens string, EmailClicks string, Conversion string")
    got = {r.user_id: r for r in normalize.normalize_events(df).collect()}
    assert got["10"].event_type == "purchase" and got["10"].utm_source == "meta"
    assert got["10"].event_id == "f528112c73b897836e812deb368c1f2c"
    assert got["11"].utm_medium == "email" and got["11"].utm_campaign == "email_blast"
    assert got["11"].event_id == "98a008880bf4512e72822a645115457f"
    assert got["2"].event_type == "signup" and got["2"].utm_source == "google"
    assert got["2"].event_id == "3a16111654f139f758c544269f7dde7d"
    assert got["9"].utm_medium == "social" and got["9"].event_id == "e0f0cf20e30ef2a9129bbe18c9b388d4"
    assert str(got["9"].event_ts) == "2021-01-01 00:21:00"


def test_golden_spend_normalisation(spark):
    # Made-up spend export rows for the test.
    rows = [("Facebook", "Awareness", "12.5", "2021-01-01"), (None, "!!!", "$16,174.00", "2021-01-02"),
            ("Google Ads", "Organic - Reach", "-3", "2021-01-03"), ("Email", "Promo", "5", "oops")]
    df = spark.createDataFrame(rows, "Channel_Used string, Campaign_Type string, Acquisition_Cost string, Date string")
    got = sorted(tuple(r) for r in normalize.normalize_spend(df).collect())
    assert [(str(d), s, m, c, str(x)) for d, s, m, c, x in got] == [
        ("2021-01-01", "meta", "cpc", "awareness", "12.5000"),
        ("2021-01-02", "direct", "direct", "unknown_campaign", "0.0000"),
        ("2021-01-03", "google ads", "organic", "organic_reach", "-3.0000"),
    ]


def test_versioned_publish_and_rebuild(spark):
    out = tempfile.mkdtemp(prefix="marts-")
    events, spend = web_events(spark, sf_dir("sf0.001")), ad_spend(spark, sf_dir("sf0.001"))
    first = marts.build_marts(events, spend, out)
    second = marts.build_marts(events, spend, out)
    assert first.counts == second.counts and first.folder != second.folder
    current = marts.current_marts(spark, out)
    assert current["channel_roi"].count() == second.counts["channel_roi"]
    assert second.counts == {name: table.count() for name, table in current.items()}
    plan = marts.row_counts(spark, second.folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedAggregation: [COUNT(*)]") == len(second.counts)
    # A build that stopped before publishing is never current.
    os.makedirs(os.path.join(out, "build=99999999999999999-partial", "sessions"))
    assert marts.current_marts(spark, out)["sessions"].count() == second.counts["sessions"]


def test_exports_from_csv_equal_parquet(spark):
    """Normalising the exports read from headered CSV gives the same canonical rows."""
    data = sf_dir("odd")
    folder = tempfile.mkdtemp(prefix="exports-csv-")
    ev_pq = exports.read_event_export(spark, os.path.join(data, "event_export.parquet"))
    sp_pq = exports.read_spend_export(spark, os.path.join(data, "spend_export.parquet"))
    sinks.write_csv(ev_pq, os.path.join(folder, "event_export"))
    sinks.write_csv(sp_pq, os.path.join(folder, "spend_export"))
    ev_csv = exports.read_event_export(spark, os.path.join(folder, "event_export"))
    sp_csv = exports.read_spend_export(spark, os.path.join(folder, "spend_export"))
    assert normalized_rows(normalize.normalize_events(ev_csv).collect()) == normalized_rows(
        normalize.normalize_events(ev_pq).collect())
    assert normalized_rows(normalize.normalize_spend(sp_csv).collect()) == normalized_rows(
        normalize.normalize_spend(sp_pq).collect())


def test_canonical_jobs_report_rows_before_and_after(spark, caplog):
    data = sf_dir("odd")
    jobs = {"spend": queries.export_spend_to_canonical, "event": queries.export_events_to_canonical}
    for kind, job in jobs.items():
        with caplog.at_level("INFO"):
            rows = job(spark, data).count()
        before = spark.read.parquet(f"{data}/{kind}_export.parquet").count()
        assert 0 < rows < before
        assert f"normalize_{job.__name__.split('_')[1]}: {before} rows before, {rows} after" in caplog.text


def test_csv_delivery_replaces_the_last_one_unchanged(spark, tmp_path):
    # Made up for the test: texts that careless CSV writers damage.
    texts = ["a,b", '"q" \\" z', " pad\t", "l1\nl2", "cr\r\nlf\rz", "\\", "007", "", None, "#c", '""', "été", "NA", "\n"]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "t string, i int").withColumn(
        "at", F.lit("2024-03-01 10:00:00.123456").cast("timestamp_ntz")).withColumn("cost", F.lit("-1.2500").cast("decimal(18,4)"))
    target = str(tmp_path / "out")
    for _ in range(2):
        back = sinks.replace_csv({"x": rows, "y": rows.filter("i < 3")}, target)
        assert back["x"].schema == rows.schema and sorted(back["x"].collect(), key=lambda r: r.i) == rows.collect()
        assert back["y"].count() == 3
    with pytest.raises(Exception, match="made up"):  # a run that stops while it writes
        sinks.replace_csv({"x": rows.limit(1), "y": rows.select(F.raise_error(F.lit("made up")).alias("t"))}, target)
    assert back["x"].count() == len(texts)
    (tmp_path / "out").rename(tmp_path / "_out-before-99990101")  # a run that stopped between its two moves
    with pytest.raises(Exception, match="made up"):
        sinks.replace_csv({"x": rows.select(F.raise_error(F.lit("made up")).alias("t"))}, target)
    assert back["x"].count() == len(texts)


def test_canonical_csv_holds_both_deliveries(spark):
    data = sf_dir("odd")
    for _ in range(2):
        got = queries.publish_canonical_csv(spark, data)
    for delivery, job in {"events": queries.export_events_to_canonical, "ad_spend": queries.export_spend_to_canonical}.items():
        want = job(spark, data)
        assert normalized_rows(got.filter(F.col("delivery") == delivery).select(*want.columns).collect()) == normalized_rows(want.collect())


def test_csv_folder_is_recognised(spark, tmp_path):
    folder = str(tmp_path / "export")
    spark.createDataFrame([("1", "NA")], "CustomerID string, Age string").write.option("header", True).csv(folder)
    row = exports.read_event_export(spark, folder).first()
    assert (row.CustomerID, row.Age) == ("1", None)


def test_tiny_counts_are_positive(spark):
    texts = {"1e-400": True, "0e5": False, "-3": False, "0.0": False, " 2 ": True, "+.5": True, "abc": False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", positive_number(F.col("t")).alias("p")).collect()
    assert {r.t: r.p for r in rows} == texts


def test_a_renamed_column_gives_a_warning(spark, caplog, tmp_path):
    ad_spend(spark, sf_dir("sf0.001")).withColumnRenamed("cost", "price").write.parquet(str(tmp_path / "ad_spend.parquet"))
    assert ad_spend(spark, str(tmp_path)).filter("cost IS NOT NULL").count() == 0
    assert "cost" in caplog.text


def test_spend_dates_can_be_stored_and_named(spark, tmp_path):
    # Made-up spend lines for the test.
    lines = [("1", "2024-03-05"), ("2", "2024-02-30")]
    spark.createDataFrame(lines, "Campaign_ID string, Date string").write.parquet(str(tmp_path / "spend_export.parquet"))
    dates = queries.coerce_spend_date(spark, str(tmp_path))
    assert dates.columns == ["Campaign_ID", "Date", "date"]
    dates.write.parquet(str(tmp_path / "dates"))
    assert [tuple(map(str, r)) for r in dates.select("date", "Date").collect()] == [("2024-03-05", "2024-03-05")]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def _events(spark):
    # Made-up events for the test: one sent twice, one id on two different rows, one without an id.
    rows = [("a", "u1", "signup"), ("a", "u1", "signup"), ("b", "u1", "purchase"), ("b", "u2", "purchase"), (None, "u3", "page_view")]
    return spark.createDataFrame(rows, "event_id string, user_id string, event_type string").select(
        "event_id", "user_id", F.lit("2024-03-05 10:00:00").cast("timestamp_ntz").alias("event_ts"), "event_type",
        *(F.lit("x").alias(c) for c in ("utm_source", "utm_medium", "utm_campaign", "referrer", "page_url")), F.lit(1).cast("decimal(18,4)").alias("revenue"))


def test_load_finds_failing_ids_with_the_rows_it_keeps(spark, tmp_path):
    loaded = marts.load_raw_events(_events(spark), str(tmp_path))
    assert loaded.rows == 1 and [r.event_id for r in loaded.table.collect()] == ["a"]
    held = tmp_path / "_quarantine"
    assert [r.event_id for r in spark.read.parquet(str(held / "event_ids")).collect()] == ["b"]
    assert sorted(r.user_id for r in spark.read.parquet(str(held / "raw_web_events")).collect()) == ["u1", "u2", "u3"]


def test_attribution_view_is_dated_without_a_join(spark, tmp_path):
    spend = spark.createDataFrame([], "date date, utm_source string, utm_medium string, utm_campaign string, cost decimal(18,4)")
    build = marts.build_marts(_events(spark), spend, str(tmp_path))
    view = build.tables["v_attribution"]
    assert {str(r.date) for r in view.collect()} == {"2024-03-05"} and view.count() == 3
    assert "Join" not in view._jdf.queryExecution().executedPlan().toString()
