"""Business rules on small hand-built tables. Every row here is made up for the tests."""

import pytest
from pyspark.sql import functions as F

from scoopline.functions.rounding import round_half_even
from scoopline.operators import baskets as B
from scoopline.operators import calendar as C
from scoopline.operators import dashboard as D
from scoopline.operators import products as P
from scoopline.operators import quality as Q
from scoopline.operators import sales as S
from scoopline.operators import silver as V
from scoopline.operators import staffing as O
from tests.tables import build

CUSTOMERS = [
    (1, "Mostrador", "Particular", "Ocasional", "Semanal", 90, "Mango", "Centro"),
    (2, "Ana", "Familiar", "VIP", "Mensual", 500, "Coco", "Norte"),
    (3, "Sin compras", "Familiar", "VIP", "Mensual", None, "Coco", "Norte"),
]
PRODUCTS = [(p, "Artesanal", 10, 40, "leche") for p in range(1, 11)]


def enriched(t):
    return V.enriched_sales(t.tickets, t.ticket_lines, t.customers, t.weather)


def test_rounding_is_half_even_on_the_scaled_value(spark):
    df = spark.createDataFrame([(0.125,), (2.665,), (1.015,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [0.12, 2.66, 1.01, 2.68]


def test_week_uses_calendar_year_with_iso_week(spark):
    t = build(spark, customers=CUSTOMERS, tickets=[
        (1, "2024-01-01 10:00:00", 1, "QR", 10), (2, "2024-12-30 10:00:00", 1, "QR", 20),
        (3, "2021-01-01 10:00:00", 1, "QR", 5)])
    rows = {r.period: r.tickets for r in S.weekly_sales(enriched(t)).collect()}
    assert rows == {"2024-W01": 2, "2021-W53": 1}
    iso = {r.period for r in S.weekly_sales(enriched(t), iso_year=True).collect()}
    assert iso == {"2024-W01", "2025-W01", "2020-W53"}


def test_basket_quartiles_interpolate(spark):
    t = build(spark, customers=CUSTOMERS, products=PRODUCTS,
              tickets=[(i, "2023-05-01 10:00:00", 1, "QR", v) for i, v in enumerate([1, 2, 4, 10], 1)],
              ticket_lines=[(i, 1, 1, 1, 1, "Mostrador") for i in range(1, 5)])
    r = B.basket_summary(B.baskets(t.ticket_lines, t.tickets)).first()
    assert (r.p25_ticket, r.median_ticket, r.p75_ticket, r.max_ticket) == (1.75, 3.0, 5.5, 10.0)


def test_null_payment_method_leaves_the_mix_but_stays_in_the_weekday_card(spark):
    t = build(spark, customers=CUSTOMERS, tickets=[
        (1, "2023-05-01 10:00:00", 1, None, 10), (2, "2023-05-01 11:00:00", 1, "QR", 30)])
    mix = S.payment_mix(enriched(t)).collect()
    assert [r.payment_method for r in mix] == ["QR"]
    assert mix[0].tx_share_pct == 100.0 and mix[0].amount_share_pct == 100.0
    assert mix[0].fee_rate == 0.01 and mix[0].fee_cost == 0.3
    card = D.payment_by_weekday(enriched(t)).collect()
    assert {(r.payment_method, r.tickets) for r in card} == {(None, 1), ("QR", 1)}


def test_unknown_payment_method_pays_no_fee(spark):
    t = build(spark, customers=CUSTOMERS, tickets=[(1, "2023-05-01 10:00:00", 1, "Vales", 10)])
    r = S.payment_mix(enriched(t)).first()
    assert (r.fee_rate, r.fee_cost) == (0.0, 0.0)


def test_equal_revenue_ranks_by_product_id(spark):
    t = build(spark, customers=CUSTOMERS, products=PRODUCTS, tickets=[(1, "2023-05-01 10:00:00", 1, "QR", 20)],
              ticket_lines=[(1, 7, 1, 1, 10, "Mostrador"), (1, 3, 1, 1, 10, "Mostrador")])
    ranks = {r.product_id: r.sales_rank for r in P.product_performance(t.ticket_lines, t.products).collect()}
    assert ranks == {3: 1, 7: 2}


def test_ticket_without_lines(spark):
    t = build(spark, customers=CUSTOMERS, products=PRODUCTS,
              tickets=[(1, "2023-05-01 10:00:00", 1, "QR", 20), (2, "2023-05-01 10:00:00", 1, "QR", 30)],
              ticket_lines=[(1, 1, 1, 2, 10, "Mostrador")])
    counts = {r.ticket_id: r.line_count for r in enriched(t).collect()}
    assert counts == {1: 1, 2: 0}
    dist = B.basket_distribution(B.baskets(t.ticket_lines, t.tickets)).collect()
    assert [(r.lines, r.baskets, r.avg_ticket) for r in dist] == [(1, 1, 20.0)]


def test_flavor_from_product_id(spark):
    products = [(p, "Premium", 1, 2, None) for p in (1, 5, 6, 75, 76)]
    t = build(spark, products=products)
    got = {r.product_id: r.flavor for r in V.product_catalog(t.products).collect()}
    assert got == {1: "Vainilla", 5: "Vainilla", 6: "Chocolate", 75: "Tequila", 76: None}


def test_zero_price_gives_null_margin_ratio(spark):
    t = build(spark, products=[(1, "Premium", 5, 0, None), (2, "Premium", None, 10, None)])
    got = {r.product_id: (r.margin, r.margin_ratio) for r in V.product_catalog(t.products).collect()}
    assert got == {1: (-5.0, None), 2: (None, None)}


def test_wholesale_spend_counts_the_whole_ticket(spark):
    t = build(spark, customers=CUSTOMERS, products=PRODUCTS, tickets=[(1, "2023-05-01 10:00:00", 2, "QR", 100)],
              ticket_lines=[(1, 1, 1, 3, 10, "Mayoreo"), (1, 2, 1, 2, 10, "Mayoreo"), (1, 3, 1, 5, 10, "Mostrador")])
    wp = P.wholesale_products(t.ticket_lines, t.products).collect()
    assert sum(r.revenue for r in wp) == 50.0
    wc = P.wholesale_customers(t.ticket_lines, t.tickets, t.customers).collect()
    assert [(r.customer_id, r.total_spent, r.orders, r.rank) for r in wc] == [(2, 100.0, 1, 1)]


def test_equal_traffic_cells_are_all_peak(spark):
    t = build(spark, customers=CUSTOMERS, tickets=[
        (1, "2023-05-01 10:00:00", 1, "QR", 1), (2, "2023-05-01 11:00:00", 1, "QR", 1),
        (3, "2023-05-02 10:00:00", 1, "QR", 1)])
    labels = {r.classification for r in S.hourly_traffic(enriched(t)).collect()}
    assert labels == {"Hora pico"}


def test_unknown_shift_without_staff(spark):
    t = build(spark, customers=CUSTOMERS, tickets=[(1, "2023-05-01 09:00:00", 1, "QR", 1)],
              shifts=[("2023-05-01", "Extra", 0, None, 50), ("2023-05-01", "Matutino", 2, None, 50),
                      ("2023-05-02", "Matutino", None, None, 50)])
    rows = {(str(r.date), r.shift): r for r in O.shift_staffing(t.shifts, enriched(t)).collect()}
    extra = rows[("2023-05-01", "Extra")]
    assert (extra.start_hour, extra.end_hour, extra.shift_cost, extra.tickets_per_employee) == (0, 8, 0.0, 0.0)
    assert extra.avg_tickets_shift == 0.0
    morning = rows[("2023-05-01", "Matutino")]
    assert (morning.shift_cost, morning.avg_tickets_shift, morning.tickets_per_employee) == (600.0, 1.0, 0.5)
    assert rows[("2023-05-02", "Matutino")].tickets_per_employee is None


def test_week_without_sales_gives_no_card_row(spark):
    t = build(spark, customers=CUSTOMERS, tickets=[(1, "2023-05-01 09:00:00", 1, "QR", 1)])
    weekly = S.weekly_sales(enriched(t))
    for card in (D.week_revenue, D.week_avg_ticket, D.week_tickets):
        assert card(weekly, "2020-W01").count() == 0
    assert D.week_tickets(weekly, "2023-W18").first().tickets == 1


def test_sale_without_weather(spark):
    t = build(spark, customers=CUSTOMERS, products=PRODUCTS,
              tickets=[(1, "2023-05-01 09:00:00", 1, "QR", 1), (2, "2023-05-02 09:00:00", 1, "QR", 1)],
              ticket_lines=[(1, 1, 1, 1, 1, "Mostrador"), (2, 1, 1, 1, 1, "Mostrador")],
              weather=[("2023-05-02", 20, 1, None)])
    e = {r.ticket_id: (r.temperature, r.precipitation, r.holiday) for r in enriched(t).collect()}
    assert e == {1: (0.0, 0.0, ""), 2: (20.0, 1.0, "")}
    detail = V.sales_line_detail(t.tickets, t.ticket_lines, t.customers, t.products, t.weather).collect()
    assert [(r.ticket_id, r.holiday) for r in detail] == [(2, None)]
    cov = C.weather_coverage(t.tickets, t.weather).collect()
    assert [(str(r.date), r.reason) for r in cov] == [("2023-05-01", "missing")]


def test_customer_without_sales(spark):
    t = build(spark, customers=CUSTOMERS, tickets=[(1, "2023-05-01 09:00:00", 2, "QR", 7),
                                                    (1, "2023-05-01 09:00:00", 2, "QR", 7),
                                                    (2, "2023-05-03 09:00:00", 2, "QR", None),
                                                    (3, "2023-05-04 09:00:00", 99, "QR", 5)])
    prof = {r.customer_id: r.summary for r in V.customer_profiles(t.customers, t.tickets).collect()}
    assert tuple(prof[3]) == (0.0, 0, 0.0, None, None)
    assert (prof[2].total_spent, prof[2].purchases, prof[2].avg_ticket) == (7.0, 2, 7.0)
    assert str(prof[2].last_purchase) == "2023-05-03 09:00:00"


def test_dated_holiday_wins_over_recurring(spark):
    days = spark.createDataFrame([("2021-01-01",), ("2021-01-02",), ("2021-12-25",)], "d string").select(
        F.to_date("d").alias("date"))
    dated = spark.createDataFrame([("2021-01-01", "Evento")], "d string, n string").select(
        F.to_date("d").alias("date"), F.col("n").alias("_dated"))
    got = {str(r.date): r.holiday for r in C.tag_holidays(days, dated=dated).collect()}
    assert got == {"2021-01-01": "Evento", "2021-01-02": "", "2021-12-25": "Navidad"}


def test_holy_week_is_monday_to_friday(spark):
    t = build(spark, tickets=[(1, "2024-03-24 09:00:00", 1, "QR", 1), (2, "2024-03-31 09:00:00", 1, "QR", 1)])
    got = {str(r.date): r.holiday for r in C.holiday_calendar(t.tickets).collect()}
    assert [got[f"2024-03-{d}"] for d in range(24, 32)] == [""] + ["Semana Santa"] * 5 + ["", ""]


def test_key_violations_group_nulls_together(spark):
    t = build(spark, ticket_lines=[(1, 1, 1, 1, 1, "M"), (1, 1, 1, 1, 1, "M"), (2, 1, 1, 1, 1, "M")])
    lines = t.ticket_lines.unionByName(spark.createDataFrame(
        [(None, 1, 1, 1, None, "M"), (None, 1, 1, 1, None, "M"), (3, None, 2, 1, None, "M")],
        t.ticket_lines.schema))
    got = {(r.ticket_id, r.product_id, r.flavor_id): r.rows for r in Q.key_violations(lines).collect()}
    assert got == {(1, 1, 1): 2, (None, 1, 1): 2, (3, None, 2): 1}


def test_orphans_and_constraint_counts(spark):
    t = build(spark, customers=CUSTOMERS, products=PRODUCTS,
              tickets=[(1, "2023-05-01 09:00:00", 99, "QR", 1), (1, "2023-05-01 09:00:00", 99, "QR", 1),
                       (2, "2023-05-01 09:00:00", None, "QR", 1)],
              ticket_lines=[(1, 1, 1, 1, 1, "M"), (5, 77, 1, 1, 1, "M"), (5, 77, 1, 1, 1, "M"), (1, 76, 2, 1, 1, "M")])
    orphans = {(r.source, r.missing, r.ticket_id, r.ref_id) for r in
               Q.orphan_rows(t.ticket_lines, t.tickets, t.products, t.customers).collect()}
    assert orphans == {("ticket_lines", "ticket", 5, 5), ("ticket_lines", "product", 5, 77),
                       ("ticket_lines", "product", 1, 76), ("tickets", "customer", 1, 99)}
    counts = {(r.table_name, r.rule): r.violating_rows
              for r in Q.violation_counts(Q.constraint_violations(t.as_dict())).collect()}
    assert counts == {("tickets", "duplicate_key"): 2, ("tickets", "orphan"): 2,
                      ("ticket_lines", "duplicate_key"): 2, ("ticket_lines", "orphan"): 3}


def test_ticket_total_mismatches(spark):
    t = build(spark, tickets=[(1, "2023-05-01 09:00:00", 1, "QR", 20), (2, "2023-05-01 09:00:00", 1, "QR", 15),
                              (3, "2023-05-01 09:00:00", 1, "QR", None), (4, "2023-05-01 09:00:00", 1, "QR", 5)],
              ticket_lines=[(1, 1, 1, 2, 10, "M"), (2, 1, 1, 1, 10, "M"), (2, 2, 1, None, 10, "M"),
                            (3, 1, 1, 1, "0.10", "M")])
    got = {r.ticket_id: (r.header_total, r.lines_total, r.difference, r.line_count)
           for r in B.ticket_total_mismatches(t.tickets, t.ticket_lines).collect()}
    assert got == {2: (15.0, 10.0, 5.0, 2), 3: (None, 0.1, None, 1), 4: (5.0, 0.0, 5.0, 0)}


def test_table_census_has_a_grand_total(spark):
    t = build(spark, customers=CUSTOMERS, products=PRODUCTS)
    got = {r.table_name: r.row_count for r in Q.table_census(t.as_dict()).collect()}
    assert got[None] == 13 and got["products"] == 10 and got["tickets"] == 0


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_results_do_not_depend_on_partitioning(spark, sf001, partitions):
    from scoopline.sources.tables import load_tables
    t = load_tables(spark, sf001)
    base = sorted(S.monthly_sales(enriched(t)).collect())
    shuffled = t.__class__(**{k: v.repartition(partitions) for k, v in t.as_dict().items()})
    assert sorted(S.monthly_sales(enriched(shuffled)).collect()) == base


def test_late_tickets_do_not_depend_on_range_width(spark):
    rows = [(1, "2023-05-01 10:00:00", 1, "QR", 1), (2, "2023-05-03 10:00:00", 1, "QR", 1),
            (3, "2023-05-02 09:00:00", 1, "QR", 1), (4, "2023-05-04 10:00:00", 1, "QR", 1),
            (5, "2023-05-01 10:00:00", 1, "QR", 1), (5, "2023-05-01 10:00:00", 1, "QR", 1),
            (6, None, 1, "QR", 1), (7, "2023-05-05 10:00:00", 1, "QR", 1)]
    t = build(spark, tickets=rows)
    want = {(3, 25 * 3600), (5, 3 * 24 * 3600)}
    for width in (1, 3, 100):
        got = {(r.ticket_id, r.lateness_seconds) for r in Q.late_tickets(t.tickets, width).collect()}
        assert got == want


def test_recency_bands_at_their_limits(spark):
    from scoopline.operators import demand as N
    t = build(spark, customers=CUSTOMERS, tickets=[
        (1, "2023-12-31 10:00:00", 1, "QR", 10), (2, "2023-12-01 10:00:00", 2, "QR", 20),
        (3, "2023-10-02 10:00:00", 3, "QR", None), (4, "2023-10-01 10:00:00", 99, "QR", 5),
        (5, "2023-11-30 10:00:00", None, "QR", 5)])
    got = {r.customer_id: (r.days_since_last, r.recency_band, r.total_spent)
           for r in N.customer_recency(t.tickets, t.customers).collect()}
    assert got == {1: (0, "activo", 10.0), 2: (30, "activo", 20.0), 3: (90, "en riesgo", 0.0),
                   99: (91, "perdido", 5.0)}


def test_channel_shares_per_month(spark):
    from scoopline.operators import demand as N
    t = build(spark, products=PRODUCTS, tickets=[(1, "2023-05-01 10:00:00", 1, "QR", 0),
                                                 (2, "2023-06-01 10:00:00", 1, "QR", 0)],
              ticket_lines=[(1, 1, 1, 3, 10, "Mayoreo"), (1, 2, 1, 1, 10, "Mostrador"), (1, 2, 1, 1, 10, "Mostrador"),
                            (2, 1, 1, 1, 5, None), (9, 1, 1, 1, 5, "Mostrador")])
    got = {(r.month, r.channel): (r.revenue, r.units, r.lines, r.revenue_share_pct)
           for r in N.channel_mix(t.tickets, t.ticket_lines).collect()}
    assert got == {(5, "Mayoreo"): (30.0, 3, 1, 75.0), (5, "Mostrador"): (10.0, 1, 1, 25.0),
                   (6, None): (5.0, 1, 1, 100.0)}


def test_flavor_demand_by_weather_band(spark):
    from scoopline.operators import demand as N
    t = build(spark, products=PRODUCTS, tickets=[(1, "2023-05-01 10:00:00", 1, "QR", 0),
                                                 (2, "2023-05-02 10:00:00", 1, "QR", 0),
                                                 (3, "2023-05-03 10:00:00", 1, "QR", 0)],
              ticket_lines=[(1, 1, 1, 4, 10, "M"), (2, 6, 1, 2, 10, "M"), (3, 1, 1, 1, 10, "M")],
              weather=[("2023-05-01", "24.9", 0, None), ("2023-05-02", 21, "0.5", None), ("2023-05-03", None, 0, None)])
    got = {(r.flavor, r.temp_band, r.rainy): (r.days, r.units, r.avg_daily_units)
           for r in N.flavor_temperature_response(t.tickets, t.ticket_lines, t.weather).collect()}
    assert got == {("Vainilla", 20, False): (1, 4, 4.0), ("Chocolate", 20, True): (1, 2, 2.0)}
