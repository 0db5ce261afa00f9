"""The dashboard's long table holds what its cards say, for any filters, without another refresh."""

from pyspark.sql import functions as F

from scoopline import jobs
from scoopline.plans import cards
from scoopline.sources.tables import load_tables


def listed(snapshot):
    rows = [tuple(r) for r in snapshot.collect()]
    assert len({r[:3] for r in rows}) == len(rows)
    return {r[:3]: r[3] if r[3] is not None else r[4] for r in rows}


def test_every_card_for_filters_chosen_later(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    cards.store_dashboard_tables(spark, source, scratch)
    whole = listed(cards.dashboard_snapshot(spark, scratch))
    assert {card for card, *_ in whole} == set(cards.CARDS)
    chosen = {"period": "2023-W10", "year": 2023, "segment": "VIP", "shift": "Nocturno"}
    got = listed(cards.dashboard_snapshot(spark, scratch, **chosen))
    assert got["week_revenue", "", "revenue"] == jobs.week_revenue(spark, source, "2023-W10").first()[0]
    want = {("monthly_revenue", f"{r.year}|{r.month}", "total_sales"): r.total_sales
            for r in jobs.monthly_revenue(spark, source, 2023).collect()}
    assert {k: v for k, v in got.items() if k[0] == "monthly_revenue"} == want
    assert {k[1] for k in got if k[0] in ("segment_revenue", "customers_by_segment")} == {"VIP"}
    assert {k[1] for k in got if k[0] == "shift_headcount"} == {"Nocturno"}
    assert got["next_month_revenue", "", "month_name"] == whole["next_month_revenue", "", "month_name"]
    assert not [k for k in listed(cards.dashboard_snapshot(spark, scratch, period="1999-W01")) if k[0] == "week_revenue"]


def test_a_short_history_has_no_forecast_cards(spark, data_root, scratch):
    t = load_tables(spark, f"{data_root}/sf0.001").as_dict()
    t["tickets"] = t["tickets"].where(F.col("ts") < F.lit("2021-06-01").cast("timestamp_ntz"))
    for name, df in t.items():
        df.write.parquet(f"{scratch}/in/{name}.parquet")
    got = listed(jobs.dashboard_snapshot(spark, f"{scratch}/in"))
    assert {card for card, *_ in got} & {"forecast_card", "production_card", "next_month_revenue"} == set()
    assert "segment_revenue" in {card for card, *_ in got}
