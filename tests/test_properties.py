"""Random small tables with copies, nulls and orphans against a pandas brute force. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from scoopline.operators import baskets as B
from scoopline.operators import sales as S
from scoopline.operators import silver as V
from scoopline.sources.schemas import TICKET_LINES, TICKETS

START = dt.datetime(2023, 1, 30, 8, 0, 0)

ticket = st.tuples(
    st.integers(1, 12),
    st.one_of(st.none(), st.integers(0, 24 * 60).map(lambda h: START + dt.timedelta(hours=h))),
    st.one_of(st.none(), st.integers(1, 4)),
    st.sampled_from(["QR", "Efectivo", None]),
    st.one_of(st.none(), st.integers(0, 50000).map(lambda c: Decimal(c) / 100)),
)
line = st.tuples(st.integers(1, 14), st.integers(1, 5), st.integers(1, 3),
                 st.one_of(st.none(), st.integers(0, 5)),
                 st.one_of(st.none(), st.integers(100, 9000).map(lambda c: Decimal(c) / 100)),
                 st.sampled_from(["Mostrador", "Mayoreo"]))


def unique_by(rows, key):
    """Keep the first row of each key, then repeat some rows so copies are exact."""
    seen = {}
    for r in rows:
        seen.setdefault(key(r), r)
    base = list(seen.values())
    return base + base[: len(base) // 3]


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ticket, min_size=1, max_size=25), st.lists(line, max_size=40))
def test_marts_match_a_brute_force(spark, raw_tickets, raw_lines):
    tickets = unique_by(raw_tickets, lambda r: r[0])
    lines = unique_by(raw_lines, lambda r: r[:3])
    t = spark.createDataFrame(tickets, TICKETS)
    l = spark.createDataFrame(lines, TICKET_LINES)
    customers = spark.createDataFrame([(1, "A", "Familiar", "VIP", "Mensual", Decimal(1), "Coco", "Centro")],
                                      "customer_id long, name string, business_type string, segment string, "
                                      "purchase_frequency string, profile_avg_ticket decimal(10,2), "
                                      "favorite_flavor string, location string")
    weather = spark.createDataFrame([], "date date, temperature decimal(5,2), precipitation decimal(5,2), holiday string")

    pt = pd.DataFrame(tickets, columns=TICKETS.fieldNames()).drop_duplicates("ticket_id")
    pt["ts"] = pd.to_datetime(pt["ts"])
    pl = pd.DataFrame(lines, columns=TICKET_LINES.fieldNames()).drop_duplicates(["ticket_id", "product_id", "flavor_id"])

    enriched = V.enriched_sales(t, l, customers, weather)
    counts = {r.ticket_id: r.line_count for r in enriched.collect()}
    want_counts = {tid: int((pl.ticket_id == tid).sum()) for tid in pt.ticket_id}
    assert counts == want_counts

    monthly = {(r.year, r.month): (r.tickets, r.total_sales, r.unique_customers)
               for r in S.monthly_sales(enriched).collect()}
    dated = pt[pt.ts.notna()]
    want_monthly = {}
    for (y, m), g in dated.groupby([dated.ts.dt.year, dated.ts.dt.month]):
        totals = [v for v in g.total if v is not None and not pd.isna(v)]
        want_monthly[(int(y), int(m))] = (len(g), float(sum(totals)) if totals else None,
                                          int(g.customer_id.dropna().nunique()))
    assert monthly == want_monthly

    baskets = {r.ticket_id: (r.lines, r.units) for r in B.baskets(l, t).collect()}
    want_baskets = {int(tid): (len(g), int(g.quantity.dropna().sum())) for tid, g in pl.groupby("ticket_id")}
    assert baskets == want_baskets
