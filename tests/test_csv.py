"""CSV files bound by their own headers, with no value lost on the way."""

import pytest

from marketfold import schemas as K
from marketfold.plans.raw_load import declare_tables, load_file, read_table
from marketfold.plans.store import Store
from marketfold.sources.csv import read_csv, read_typed_csv

CUSTOMERS = "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    (tmp_path / "one file.csv").write_text('a,b\n1,"x, ""y""\nz "\n')
    (tmp_path / "two.csv").write_text("b,extra,a\nNA,9,2\n")
    rows = read_typed_csv(spark, str(tmp_path), spark.createDataFrame([], "a int, b string").schema)
    assert sorted(map(tuple, rows.collect())) == [(1, 'x, "y"\nz '), (2, None)]


def test_unreadable_text_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a\n268.0\n")
    schema = spark.createDataFrame([], "a int").schema
    assert read_typed_csv(spark, str(tmp_path), schema).first().a == 268
    (tmp_path / "b.csv").write_text("a\n123d\n")
    with pytest.raises(Exception, match="unreadable a: 123d"):
        read_typed_csv(spark, str(tmp_path), schema).collect()


@pytest.mark.parametrize(("zip_code", "reason"), [("1037.0", None), ("123d", "type"), ("", "missing value")])
def test_customer_files_load_whole_or_say_why(spark, tmp_path, zip_code, reason):
    (tmp_path / "c.csv").write_text(f"{CUSTOMERS}c1,u1,2000,rio,RJ\nc2,u2,{zip_code},sao paulo,SP\n")
    store = Store.fresh(spark, "csv-test")
    declare_tables(store)
    report = load_file(store, K.CUSTOMERS, read_csv(spark, str(tmp_path), K.CUSTOMERS.column_names))
    assert (report.reason, report.n_records) == (reason, 2)
    assert read_table(store, "customers").count() == report.n_rows == (0 if reason else 2)


def test_bad_timestamp_rejects_the_orders_file(spark, tmp_path):
    header = ",".join(K.ORDERS.column_names)
    when = "2021-01-01 10:00:00"
    # Made up for the test: the approval time is not a time.
    (tmp_path / "o.csv").write_text(f"{header}\no1,c1,delivered,{when},garbage,{when},{when},{when}\n")
    store = Store.fresh(spark, "csv-orders")
    declare_tables(store)
    report = load_file(store, K.ORDERS, read_csv(spark, str(tmp_path), K.ORDERS.column_names))
    assert report.outcome == "rejected" and report.problems == {"bad:order_approved_at": 1}
