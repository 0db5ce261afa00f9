"""CSV exports with awkward texts and damaged lines. All rows are made up for the tests."""

import os

from scoopline.plans.refresh import csv_load
from scoopline.sources.files import read_csv, read_mart, write_csv
from scoopline.sources.schemas import CUSTOMERS
from tests.tables import build

TEXTS = ["plain", " outer blanks ", "   ", "comma, inside", 'say "hi"', '"', '""', "back\\slash", 'ends with \\', '\\"', "two\nlines",
         "carriage\rreturn", "both\r\nof them", "\nfirst", "last\n", "Cafetería", "tab\t", " ", "#no comment", "null", "\U0001f366"]
CUSTOMER_ROWS = [(i, text, text, None, "x", "1.50", None, text) for i, text in enumerate(TEXTS)]


def stored(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_texts_survive_a_round_trip(spark, scratch):
    t = build(spark, customers=[*CUSTOMER_ROWS, CUSTOMER_ROWS[3]])
    write_csv(t.customers, f"{scratch}/customers")
    assert stored(read_csv(spark, f"{scratch}/customers", CUSTOMERS)) == stored(t.customers)


def test_load_keeps_rows_and_sets_damaged_lines_aside(spark, scratch):
    t = build(spark, customers=[*CUSTOMER_ROWS, (99, "", None, None, None, None, None, None)],
              tickets=[(1, "2024-01-02T03:04:05.000006", None, "QR", "12.30")] * 2)
    for name, df in t.as_dict().items():
        write_csv(df, f"{scratch}/export/{name}")
    damaged = ["x", "7,2024-13-45T00:00:00,1,QR,5", "8,,,,,,,,", '9,,1,"Q, R",five']
    with open(os.path.join(scratch, "export", "tickets", "part-more.csv"), "w") as f:
        f.write("\n".join(["ticket_id,ts,customer_id,payment_method,total", "3,,,,", *damaged]) + "\n")
    report = {r.table_name: tuple(r)[1:] for r in csv_load(spark, f"{scratch}/export", f"{scratch}/lake").collect()}
    characters = 3 * sum(map(len, TEXTS)) + len(TEXTS)
    assert report["customers"] == (len(TEXTS) + 1, 0, 6 * len(TEXTS) + 1, characters)
    assert report["tickets"] == (3, 4, 9, 4)
    assert report["weather"] == (0, 0, 0, 0)
    tickets = read_mart(spark, f"{scratch}/lake/bronze/tickets")
    assert stored(tickets.where("ticket_id = 1")) == stored(t.tickets)
    aside = read_mart(spark, f"{scratch}/lake/quarantine/csv/tickets")
    assert sorted(r[0] for r in aside.collect()) == sorted(damaged)
