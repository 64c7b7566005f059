"""Hand-worked cases of the two cost reports.

Each case is its own contract of company 44 at site 60100 (status 1, stage 1,
situation 0) with one item: number 1, input CEM, quantity 100, price 10,
unless the case says otherwise. ``x@y`` is a measurement line of quantity x at
price y in its own approved measurement plus a progress record of quantity x
in it. The expected figures were worked out by hand from the formulas.
"""


import pytest

from sitecost.plans import reports

from ledger_builder import D, Ledger

MEASURES = [
    "effective_price",
    "adjusted_qty",
    "adjusted_total",
    "share",
    "measured_qty",
    "measured_value",
    "balance_qty",
    "balance_value",
]


def build():
    lg = Ledger()
    for code, kind in [("CEM", 3), ("PA", 1), ("PB", 2)]:
        lg.add("input_catalog", input_code=code, description=f"Insumo {code}", input_type=kind, unit="UN")
    next_no = {}

    def contract(c, site="60100", status=1, company=44, header=True):
        if header:
            lg.add("contracts", company_id=company, contract_id=c, site_id=site, subject=f"Contract {c}", stage=1,
                   status=status, situation=0, notes=f"note {c}")

    def item(c, item_no=1, qty=100, price=10, company=44, code="CEM"):
        lg.add("contract_items", company_id=company, contract_id=c, item_no=item_no, input_code=code,
               description=f"Item {code}", cap_code="K", category="C", unit="UN", qty=qty, unit_price=price)

    def link(c, plan, amount, item_no=1, site="60100", company=44):
        lg.add("plan_links", company_id=company, contract_id=c, item_no=item_no, site_id=site, plan_input_code=plan,
               plan_service="S1", plan_item="01.01", plan_product=1, plan_contract=1, amount=amount)

    def measured(c, qty, price, status=2, progress=True, item_no=1, header=True, company=44):
        no = next_no.get(c, 0) + 1
        next_no[c] = no
        if header:
            lg.add("measurements", company_id=company, contract_id=c, measurement_no=no, status=status)
        lg.add("measurement_items", company_id=company, contract_id=c, measurement_no=no, item_no=item_no,
               input_code="CEM", qty=qty, unit_price=price)
        if progress:
            lg.add("progress_records", company_id=company, contract_id=c, measurement_no=no, item_no=item_no,
                   input_code="CEM", qty=qty)

    def amend(c, no, contract_value=1000, change=0, item_no=1, qty=1, price=1):
        lg.add("amendment_lines", company_id=44, contract_id=c, amendment_no=no, item_no=item_no, input_code="CEM",
               qty=qty, unit_price=price, contract_value=contract_value, amendment_value=change,
               measured_qty=0, measured_total=0)

    # Inside report cases.
    contract(1); item(1); link(1, "PA", 1000)
    contract(2); item(2); link(2, "PA", 1000); measured(2, 10, 10); measured(2, 20, 11)
    contract(3); item(3); link(3, "PA", 600); link(3, "PB", 400); measured(3, 50, 10)
    contract(4); item(4); link(4, "PA", 600); link(4, "PB", 400); measured(4, 50, 12.5)
    contract(5, status=2); item(5); link(5, "PA", 1000); amend(5, 1, 1000, 100); amend(5, 2, 1000, 200)
    contract(6, status=2); item(6); link(6, "PA", 1000); amend(6, 1, 1000, 100); amend(6, 2, 1000, 200)
    measured(6, 30, 10)
    contract(7, status=1); item(7); link(7, "PA", 1000); amend(7, 1, 1000, 100); amend(7, 2, 1000, 200)
    contract(8, status=2); item(8); link(8, "PA", 600); link(8, "PB", 400); amend(8, 1, 1000, 200)
    contract(9); item(9); link(9, "PA", 1000); measured(9, 120, 10)
    contract(10); item(10); link(10, "PA", 1000); measured(10, 99.995, 10)
    contract(11); item(11); link(11, "PA", 600); link(11, "PA", 400); measured(11, 50, 10)
    contract(12, status=2); item(12); link(12, "PA", 1000, site="O4120")
    amend(12, 1, 1000, 100); amend(12, 2, 1000, 200)
    contract(13); item(13); link(13, "PA", 1000); link(13, "PB", 0); measured(13, 50, 12.5)
    contract(14, status=2); item(14, 1); item(14, 2); link(14, "PA", 1000, 1); link(14, "PA", 1000, 2)
    amend(14, 1, 1000, 100, item_no=1); amend(14, 2, 1000, 200, item_no=2)
    contract(15); item(15); link(15, "PA", 1000); measured(15, 99.99, 10)
    contract(16); item(16); link(16, "PA", 1000); measured(16, 10, 12); measured(16, -10, 12)
    contract(17, status=2); item(17); link(17, "PA", 1000); amend(17, 1, 1000, -1000); measured(17, 30, 10)
    contract(18, status=2); item(18, 1); item(18, 2); link(18, "PA", 1000, 1); link(18, "PA", 1000, 2)
    amend(18, 1, 1000, 100, item_no=1); amend(18, 1, 1000, 200, item_no=2)
    # Outside report cases.
    contract(21); item(21)
    contract(22); item(22); measured(22, 30, 12)
    contract(23); item(23); amend(23, 1, 1000, 0, qty=120, price=11)
    contract(24); item(24); measured(24, 30, 10); measured(24, 10, 14, status=1); measured(24, 5, 16, header=False, progress=False)
    contract(25); item(25); measured(25, 120, 10)
    contract(26); item(26); link(26, "PA", 1000, site=None)
    # In neither report.
    contract(31); item(31); link(31, "PA", 0)
    contract(32); item(32); link(32, "PX", 1000)
    contract(33); item(33, qty=0); link(33, "PA", 1000)
    contract(34); item(34, price=None); link(34, "PA", 1000)
    contract(35, company=45); item(35, company=45); link(35, "PA", 1000, company=45)
    contract(36, site="70200"); item(36)
    contract(37, header=False); item(37)
    return lg


INSIDE = {
    (1, 1, "PA"): (10, 100, 1000, 1, 0, 0, 100, 1000),
    (2, 1, "PA"): ("10.66666667", "93.75", 1000, 1, 30, 320, "63.75", 680),
    (3, 1, "PA"): (10, 60, 600, "0.6", 30, 300, 30, 300),
    (3, 1, "PB"): (10, 40, 400, "0.4", 20, 200, 20, 200),
    (4, 1, "PA"): ("12.5", 48, 600, "0.48", 24, 300, 24, 300),
    (4, 1, "PB"): ("12.5", 32, 400, "0.32", 16, 200, 16, 200),
    (5, 1, "PA"): (10, 120, 1200, 1, 0, 0, 120, 1200),
    (6, 1, "PA"): (10, 100, 1200, 1, 30, 300, 90, 900),
    (7, 1, "PA"): (10, 100, 1000, 1, 0, 0, 100, 1000),
    (8, 1, "PA"): (10, 120, 1200, "1.2", 0, 0, 120, 1200),
    (8, 1, "PB"): (10, 120, 1200, "1.2", 0, 0, 120, 1200),
    (9, 1, "PA"): (10, 100, 1000, 1, 120, 1200, 0, 0),
    (10, 1, "PA"): (10, 100, 1000, 1, "99.995", "999.95", 0, "0.05"),
    (12, 1, "PA"): (10, 100, 1000, 1, 0, 0, 100, 1000),
    (13, 1, "PA"): ("12.5", 80, 1000, "0.8", 40, 500, 40, 500),
    (14, 1, "PA"): (10, 100, 1000, 1, 0, 0, 100, 1000),
    (14, 2, "PA"): (10, 120, 1200, 1, 0, 0, 120, 1200),
    (15, 1, "PA"): (10, 100, 1000, 1, "99.99", "999.90", "0.01", "0.10"),
    (16, 1, "PA"): (10, 100, 1000, 1, 0, 0, 100, 1000),
    (17, 1, "PA"): (10, 100, 0, 1, 30, 300, 0, 0),
    (18, 1, "PA"): (10, 110, 1100, 1, 0, 0, 110, 1100),
    (18, 2, "PA"): (10, 100, 1000, 1, 0, 0, 100, 1000),
}
# Case 11 has two links to the same plan input; they differ only in amount.
CASE_11 = {600: (10, 60, 600, 1, 50, 500, 10, 100), 400: (10, 40, 400, 1, 50, 500, 0, 0)}

OUTSIDE = {
    (21, None): (10, 100, 1000, 1, 0, 0, 100, 1000),
    (22, 2): (12, 100, 1000, 1, 30, 360, 70, 700),
    (23, None): (10, 132, 1320, 1, 0, 0, 132, 1320),
    (24, 2): (10, 100, 1000, 1, 30, 300, 70, 700),
    (24, 1): (14, 100, 1000, 1, 30, 420, 70, 700),
    (24, None): (16, 100, 1000, 1, 30, 480, 70, 700),
    (25, 2): (10, 100, 1000, 1, 120, 1200, -20, -200),
    (26, None): (10, 100, 1000, 1, 0, 0, 100, 1000),
}


def as_decimals(values):
    return tuple(D(v) for v in values)


def measures(row):
    return tuple(row[m] for m in MEASURES)


@pytest.fixture(scope="module")
def results(spark):
    tables = build().tables(spark)
    inside = reports.inside_report(tables).collect()
    outside = reports.outside_rows(tables).collect()
    return inside, outside


def test_inside_cases(results):
    inside, _ = results
    got = {}
    for r in inside:
        if r["contract_id"] == 11:
            assert measures(r) == as_decimals(CASE_11[int(r["adjusted_total"])])
            continue
        key = (r["contract_id"], r["item_no"], r["plan_input_code"])
        assert key not in got, f"row repeated for {key}"
        got[key] = measures(r)
    assert sorted(got) == sorted(INSIDE)
    for key, want in INSIDE.items():
        assert got[key] == as_decimals(want), key
    assert sum(1 for r in inside if r["contract_id"] == 11) == 2


def test_outside_cases(results):
    _, outside = results
    got = {}
    for r in outside:
        key = (r["contract_id"], r["measurement_status"])
        assert key not in got, f"row repeated for {key}"
        got[key] = measures(r)
    assert sorted(got, key=str) == sorted(OUTSIDE, key=str)
    for key, want in OUTSIDE.items():
        assert got[key] == as_decimals(want), key


def test_labels_and_lost_header(results):
    inside, outside = results
    first = next(r for r in inside if r["contract_id"] == 1)
    assert (first["input_type_label"], first["stage_label"], first["status_label"], first["situation_label"]) == (
        "3 - MATERIAIS",
        "01 - Em Andamento",
        "1 - Aprovado",
        "0 - Andamento",
    )
    assert first["link_kind"] == "Vinculado por Dentro"
    lost = next(r for r in inside if r["contract_id"] == 12)
    assert (lost["subject"], lost["notes"], lost["status_label"], lost["stage_label"], lost["situation_label"]) == (
        None,
        None,
        None,
        "",
        "",
    )
    null_site = next(r for r in outside if r["contract_id"] == 26)
    assert null_site["plan_input_code"] == "PA" and null_site["plan_input_description"] == "PA"
    assert null_site["site_id"] is None and null_site["contract_site_id"] == "60100"
    assert null_site["link_kind"] == "Vinculado por Fora"


def test_reports_are_disjoint_and_skip_out_of_scope(results):
    inside, outside = results
    inside_contracts = {r["contract_id"] for r in inside}
    outside_contracts = {r["contract_id"] for r in outside}
    assert not inside_contracts & outside_contracts
    assert not ({31, 32, 33, 34, 35, 36, 37} & (inside_contracts | outside_contracts))
