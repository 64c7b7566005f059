"""Data-quality, summary and history jobs on one small made-up ledger, figures worked out by hand."""

from datetime import date, datetime

import pytest

from sitecost.plans import jobs
from sitecost.sources.schemas import SCHEMAS
from sitecost.sources.tables import table_path

from ledger_builder import D, Ledger

JAN, FEB, MAR = datetime(2024, 1, 10, 8), datetime(2024, 2, 1, 8), datetime(2024, 3, 1, 9)


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    """Contract 7 has a header at site A; contract 8 has none."""
    lg = Ledger()
    for code in ("CEM", "STL"):
        lg.add("input_catalog", input_code=code, description=code.lower(), input_type=3, unit="UN")
    lg.add("contracts", company_id=1, contract_id=7, site_id="A", status=1, start_date=JAN.date(), updated_at=JAN)

    def add(table, contract, item=None, code=None, **values):
        keys = {"company_id": 1, "contract_id": contract, "item_no": item}
        name = "plan_input_code" if table == "plan_links" else "input_code"
        lg.add(table, **keys, **{name: code}, **values)

    for contract, item, code, qty, price in [(7, 1, "CEM", 100, 10), (7, 2, "cem ", 5, 2), (7, 3, "STL", 10, None), (7, 4, "CEM", 1, 1), (8, 1, "XX", 3, 4)]:
        add("contract_items", contract, item, code, qty=qty, unit_price=price, unit="UN")
    for contract, item, code, site, amount in [(7, 1, "CEM", "A", 600), (7, 1, "CEM", None, 300), (7, 2, "ZZ", "B", 10), (8, 1, "CEM", "A", 12)]:
        add("plan_links", contract, item, code, site_id=site, amount=amount, plan_item="1")
    lg.add("measurements", company_id=1, contract_id=7, measurement_no=1, status=2, measured_at=JAN)
    lg.add("measurements", company_id=1, contract_id=7, measurement_no=2, status=0, measured_at=FEB)
    for no, item, code, qty, price, when in [(1, 1, "CEM", 10, 11, JAN), (1, 1, "CEM", 10, 11, JAN), (1, 1, "CEM", -1, 11, MAR), (2, 2, "cem ", 1, 2, FEB), (9, 1, "CEM", 5, 1, JAN)]:
        add("measurement_items", 7, item, code, measurement_no=no, qty=qty, unit_price=price, recorded_at=when)
    for no, qty in [(1, 120), (9, 1)]:
        add("progress_records", 7, 1, "CEM", measurement_no=no, qty=qty, recorded_at=JAN)
    for item, value, change, price, when in [(1, 1000, 200, 12, datetime(2024, 1, 5)), (2, 10, 5, 3, FEB)]:
        add("amendment_lines", 7, item, "CEM", amendment_no=1, qty=1, unit_price=price, contract_value=value, amendment_value=change, measured_qty=0, measured_total=0, signed_at=when)
    folder = str(tmp_path_factory.mktemp("worked"))
    tables = lg.tables(spark)
    for name in SCHEMAS:
        tables.get(name).write.parquet(table_path(folder, name))
    return folder


CASES = {
    "orphan_measurement_lines": ("source measurement_no qty", [("measurement_items", 9, 5), ("progress_records", 9, 1)]),
    "items_without_contract": ("contract_id item_no", [(8, 1)]),
    "uncatalogued_codes": ("source code rows", [("item", "XX", 1), ("item", "cem ", 1), ("measurement_line", "cem ", 1), ("plan_link", "ZZ", 1)]),
    "code_variants": ("raw_code catalog_code items", [("cem ", "CEM", 1)]),
    "duplicate_measurement_lines": ("item_no qty copies", [(1, 10, 2)]),
    "late_measurement_lines": ("item_no lag_days", [(1, 51)]),
    "link_site_issues": ("contract_id item_no issue", [(7, 1, "null_site"), (7, 2, "other_site"), (8, 1, "no_header")]),
    "link_amount_gaps": ("item_no n_links item_value linked_amount gap", [(1, 2, 1000, 900, 100)]),
    "amendment_conflicts": ("input_code n_items max_amendment_no lines_at_max", [("CEM", 2, 1, 2)]),
    "contract_cost_summary": ("contract_id n_items contracted_value measured_value remaining_value", [(7, 4, 1011, 209, 802)]),
    "site_cost_summary": ("site_id n_contracts contracted_value measured_value", [("A", 1, 1011, 209)]),
    "monthly_measured_value": ("month n_lines measured_qty measured_value", [(date(2024, 1, 1), 3, 19, 209)]),
    "overrun_items": ("item_no executed_qty overrun_qty", [(1, 120, 20)]),
    "unmeasured_items": ("contract_id item_no", [(7, 2), (7, 4), (8, 1)]),
    "amendment_history": ("item_no n_amendments total_amendment_value last_signed_at", [(1, 1, 200, datetime(2024, 1, 5)), (2, 1, 5, FEB)]),
    "measurement_status_overview": ("status n_headers n_lines value", [(None, 0, 1, 5), (0, 1, 1, 2), (2, 1, 3, 209)]),
    "contract_position_by_month": (
        "month contracted_value measured_value remaining_value",
        [(date(2024, 1, 1), 1211, 209, 1002), (date(2024, 2, 1), 1216, 209, 1007)],
    ),
    "price_in_force_audit": ("qty unit_price price_in_force gap_value", [(-1, 11, 12, 1), (10, 11, 12, -10), (10, 11, 12, -10)]),
    "suggest_plan_links": ("contract_id item_no plan_input_code n_votes vote_share", [(7, 4, "CEM", 1, 1.0)]),
}


@pytest.mark.parametrize("name", CASES)
def test_worked_case(spark, ledger, name):
    columns, expected = CASES[name]
    got = [tuple(r) for r in getattr(jobs, name)(spark, ledger).select(*columns.split()).collect()]
    assert sorted(map(plain, got), key=str) == sorted(map(plain, expected), key=str)


def plain(row):
    """Numbers of any type as one type, so decimals compare with whole numbers."""
    return tuple(D(x).normalize() if isinstance(x, (int, float, D(1).__class__)) else x for x in row)
