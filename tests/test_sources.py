"""Raw inputs in other layouts: headed CSV and a JSON-object dictionary.
All rows are made up for the test."""

import json
import os
import tempfile

import pytest
from riskloom.functions.columns import parse_event_time
from riskloom.sources.raw import clean_transactions, clean_users, mcc_dictionary, read_mcc_json, read_table, write_text_inputs


def test_csv_tables_clean_like_parquet(spark):
    folder = tempfile.mkdtemp(prefix="riskloom-csv-")
    with open(os.path.join(folder, "card_transactions.csv"), "w") as f:
        f.write("txn_id,date,client_id,card_id,amount,use_chip,merchant_id,mcc,extra\n")
        f.write("1,2019-01-01 10:00:00,7,1,$12.345,Chip,3,5411,x\n")
        f.write('2,2019-02-30 10:00:00,7,1,"$1,200.00",Swipe,3,5411,y\n')
        f.write("3,,8,2,n/a,Online,4,,z\n")
    with open(os.path.join(folder, "card_users.csv"), "w") as f:
        f.write("id,current_age,yearly_income,per_capita_income,total_debt,latitude,longitude\n")
        f.write('7,40,"$59,696",$20000,$0,41.7,-87.6\n')
        f.write("8,,$30000,n/a,,NaN,-80.0\n")
    txns = {r.txn_id: r for r in clean_transactions(read_table(spark, folder, "card_transactions", "csv")).collect()}
    assert sorted(txns) == [1, 3]
    assert float(txns[1].amount) == 12.35 and txns[1].mcc == 5411
    assert txns[3].transaction_time is None and not txns[3].amount_parsed and txns[3].mcc is None
    users = {r.client_id: r for r in clean_users(read_table(spark, folder, "card_users", "csv")).collect()}
    assert users[7].yearly_income is None and float(users[7].total_debt) == 0
    assert users[8].latitude is None and users[8].current_age is None


def test_csv_fields_hold_quotes_line_breaks_and_empty_text(spark, tmp_path):
    rows = [(1, 'He said "no", then\r\nleft', ""), (2, None, " n/a "), (3, "\n", "\\"), (4, '""', None)]
    table = spark.createDataFrame(rows, "client_id int, date string, amount string").coalesce(1)
    write_text_inputs({"card_transactions": table}, str(tmp_path))
    back = read_table(spark, str(tmp_path), "card_transactions").orderBy("client_id").collect()
    assert [tuple(r) for r in back] == [(str(i), *rest) for i, *rest in rows]


def test_event_times_in_every_accepted_layout(spark):
    times = {
        "2016-05-01": "2016-05-01 00:00:00",
        "2016-05-01 09:30:00": "2016-05-01 09:30:00",
        "2016-05-01T09:30:00": "2016-05-01 09:30:00",
        "2016-05-01 09:30:00.25": "2016-05-01 09:30:00.250000",
        "2016-05-01T09:30:00.123456Z": "2016-05-01 09:30:00.123456",
        "2016-05-01T09:30:00-05:00": "2016-05-01 14:30:00",
        "2016-05-01 09:30:00-0500": "2016-05-01 14:30:00",
        "2016-05-01 09:30": "2016-05-01 09:30:00",
        "2016-05-01T09:30+01:00": "2016-05-01 08:30:00",
        "2016-05-01 09:30:00.123456789": "2016-05-01 09:30:00.123456",
        "2016-5-1": None,
        "2016-05": None,
        " 2016-05-01": None,
        "2016-05-01 09:30:60": None,
        "2016-02-30": None,
        "2016-05-01 25:00:00": None,
        "01/05/2016": None,
        "TBD": None,
        "": None,
    }
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = {r.t: r.at for r in df.select("t", parse_event_time("t").cast("string").alias("at")).collect()}
    assert {t: at and at.rstrip("0").rstrip(".") for t, at in got.items()} == {
        t: at and at.rstrip("0").rstrip(".") for t, at in times.items()
    }


def test_json_object_dictionary(spark):
    folder = tempfile.mkdtemp(prefix="riskloom-json-")
    path = os.path.join(folder, "mcc_codes.json")
    with open(path, "w") as f:
        json.dump({"5411": "Grocery stores", "7995": "Betting"}, f)
    got = {r.mcc: r.mcc_description for r in mcc_dictionary(read_mcc_json(spark, path)).collect()}
    assert got == {5411: "Grocery stores", 7995: "Betting"}
    with open(path, "w") as f:
        json.dump({"54x1": "Bad key"}, f)
    with pytest.raises(Exception):
        mcc_dictionary(read_mcc_json(spark, path)).collect()


def test_feature_table_round_trip_in_both_formats(spark):
    from riskloom.sources.model_store import write_id_list, read_id_list, write_table

    folder = tempfile.mkdtemp(prefix="riskloom-out-")
    df = spark.createDataFrame([(1, "train", 0.5), (2, "test", -1.25), (3, "test", 2.0)], "client_id long, cohort string, x double")
    write_table(df, os.path.join(folder, "p"), partition_by=["cohort"])
    write_table(df, os.path.join(folder, "c"), partition_by=["cohort"], fmt="csv")
    back = spark.read.parquet(os.path.join(folder, "p")).where("cohort = 'test'")
    assert sorted(r.client_id for r in back.collect()) == [2, 3]
    csv = spark.read.option("header", True).csv(os.path.join(folder, "c")).where("cohort = 'test'")
    assert sorted(int(r.client_id) for r in csv.collect()) == [2, 3]
    ids = df.where("cohort = 'test'").select("client_id")
    write_id_list(ids, os.path.join(folder, "ids"))
    assert sorted(r.client_id for r in read_id_list(spark, os.path.join(folder, "ids")).collect()) == [2, 3]
    text = "".join(open(os.path.join(folder, "ids", f)).read() for f in os.listdir(os.path.join(folder, "ids")) if f.startswith("part"))
    assert json.loads(text) in ([2, 3], [3, 2])
