"""Pending measurement value on hand-worked rows."""

from decimal import Decimal

from sitecost.operators.summaries import pending_measurement_value

from ledger_builder import Ledger


def test_pending_headers_with_their_lines(spark):
    # Made-up ledger: an approved header, an open one with a repeated line and
    # a line without price, a NULL-status header without lines, and a line
    # whose header is missing.
    ledger = (
        Ledger()
        .add("measurements", company_id=1, contract_id=10, measurement_no=1, status=2)
        .add("measurements", company_id=1, contract_id=10, measurement_no=2, status=0)
        .add("measurements", company_id=1, contract_id=10, measurement_no=3, status=None)
        .add("measurement_items", company_id=1, contract_id=10, measurement_no=1, item_no=1, input_code="A", qty=5, unit_price=2)
        .add("measurement_items", company_id=1, contract_id=10, measurement_no=2, item_no=1, input_code="A", qty=1.5, unit_price=3.333)
        .add("measurement_items", company_id=1, contract_id=10, measurement_no=2, item_no=1, input_code="A", qty=1.5, unit_price=3.333)
        .add("measurement_items", company_id=1, contract_id=10, measurement_no=2, item_no=2, input_code="B", qty=7, unit_price=None)
        .add("measurement_items", company_id=1, contract_id=10, measurement_no=9, item_no=1, input_code="A", qty=1, unit_price=1)
    )
    t = ledger.tables(spark)
    got = {
        (r["measurement_no"], r["status"], r["n_lines"], r["measured_value"])
        for r in pending_measurement_value(t.measurements, t.measurement_items).collect()
    }
    # 2 x 1.5 x 3.333 = 9.999 -> 10.00; the priceless line counts but adds nothing.
    assert got == {(2, 0, 3, Decimal("10.00")), (3, None, 0, Decimal("0.00"))}
