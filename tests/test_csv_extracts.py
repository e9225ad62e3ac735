import os

from tallyloom import tasks
from tallyloom.sources.extracts import FORMAT_SETTING, Extracts, read_extract, unreadable_values
from tallyloom.sources.schemas import SCHEMAS


def test_headed_csv_extract_with_declared_types(spark, out_dir):
    # Made-up enrolment and ledger extracts as delivered CSV text.
    os.makedirs(out_dir, exist_ok=True)
    with open(f"{out_dir}/enrollment.csv", "w", newline="") as fh:
        fh.write("member_id,account_close_key,is_bns,is_vcl,is_prepaid,enroll_ts\r\n")
        fh.write("A1,0,TRUE,T,1,2024-01-02 03:04:05\r\n")
        fh.write("B2,NA,false,0,NA,\r\n")
    with open(f"{out_dir}/points_ledger.csv", "w", newline="") as fh:
        fh.write("ledger_id,member_id,points,source_id,point_type_id,point_ts,posted_ts,description\r\n")
        fh.write('1,A1,10,0,1,2024-01-02 03:04:05,2024-01-02 04:00:00,"CAFE, ON MAIN"\r\n')
        fh.write('2,B2,NA,7,1282,2024-01-03 00:00:00,2024-01-03 01:00:00,"SAY ""HI"""\r\n')
    x = Extracts(spark, out_dir, fmt="csv")
    rows = sorted(tuple(r) for r in x.enrollment.collect())
    assert rows[0][:5] == ("A1", 0, True, True, True)
    assert rows[1][:5] == ("B2", None, False, False, None)
    ledger = {r["ledger_id"]: r for r in read_extract(spark, out_dir, "points_ledger", "csv").collect()}
    assert ledger[1]["description"] == "CAFE, ON MAIN" and ledger[1]["points"] == 10
    assert ledger[2]["points"] is None and ledger[2]["description"] == 'SAY "HI"'
    assert str(ledger[1]["point_ts"]) == "2024-01-02 03:04:05"


def test_values_of_another_type_are_counted(spark, out_dir):
    # Made-up balances, two of them unreadable.
    os.makedirs(out_dir, exist_ok=True)
    with open(f"{out_dir}/account_balance.csv", "w") as fh:
        fh.write("member_id,points_balance,updated_ts\nA1,ten,2024-01-02 03:04:05\nB2,NA,yesterday\nC3,7,NA\n")
    counts = dict(unreadable_values(spark, out_dir, "account_balance").collect())
    assert counts == {"member_id": 0, "points_balance": 1, "updated_ts": 1}


def test_jobs_give_the_same_from_csv_and_parquet(spark, data_dir, out_dir):
    folder = os.path.join(data_dir, "sf0.01")
    for name in SCHEMAS:
        writer = read_extract(spark, folder, name).write.option("header", True).option("nullValue", "NA").option("escape", '"')
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(f"{out_dir}/{name}.csv")
    jobs = (tasks.brand_ratings, tasks.top_merchants)
    expected = [sorted(job(spark, folder).collect()) for job in jobs]
    spark.conf.set(FORMAT_SETTING, "csv")
    try:
        assert [sorted(job(spark, out_dir).collect()) for job in jobs] == expected and all(expected)
    finally:
        spark.conf.unset(FORMAT_SETTING)
