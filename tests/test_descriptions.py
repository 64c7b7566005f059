"""Matches by description and working periods on small ledgers worked out by hand."""

from datetime import datetime

from sitecost.operators.activity import contract_activity_spans
from sitecost.operators.descriptions import match_item_descriptions

from ledger_builder import Ledger


def test_descriptions_match_whatever_their_accents_order_and_case(spark):
    ledger = Ledger()
    for code, text in [("B", "Concreto usinado fck 30"), ("A", "CONCRETO, usinado FCK-30!"), ("C", "Areia média"), ("D", None), ("E", "--")]:
        ledger.add("input_catalog", input_code=code, description=text)
    texts = ["30 fck concreto usinado", "AREIA MEDIA lavada", "areia", None, "!", "concreto usinado fck 30 bombeado extra"]
    for number, text in enumerate(texts):
        ledger.add("contract_items", company_id=1, contract_id=1, item_no=number, input_code="X", description=text)
    ledger.add("contract_items", company_id=1, contract_id=1, item_no=9, input_code=" a ", description="areia media")
    t = ledger.tables(spark)
    got = {r.item_no: (r.catalog_code, r.similarity, r.n_equal) for r in match_item_descriptions(t.contract_items, t.input_catalog).collect()}
    none = (None, None, 0)
    assert got == {0: ("A", 1.0, 2), 1: ("C", 2 / 3, 1), 2: none, 3: none, 4: none, 5: ("A", 4 / 6, 2)}


def test_work_pauses_after_more_than_the_gap(spark):
    ledger = Ledger()
    days = [datetime(2024, 1, 1), datetime(2024, 2, 15), datetime(2024, 3, 31, 0, 0, 1), datetime(2024, 4, 2), datetime(2024, 3, 1)]
    for number, day in enumerate(days, 1):
        ledger.add("measurements", company_id=1, contract_id=1, measurement_no=number, measured_at=day)
        ledger.add("progress_records", company_id=1, contract_id=1, measurement_no=number, item_no=1, qty=0 if number == 5 else 2)
    ledger.add("progress_records", company_id=1, contract_id=1, measurement_no=8, item_no=1, qty=2)
    t = ledger.tables(spark)
    rows = contract_activity_spans(t.measurements, t.progress_records).orderBy("started_at").collect()
    assert [(r.started_at, r.ended_at, r.n_measurements, r.idle_days) for r in rows] == [
        (days[0], days[1], 2, 45),
        (days[2], days[3], 2, None),
    ]
