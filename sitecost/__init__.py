"""Construction contract cost control on Spark.

The package turns a company's contract ledger (contracts, items, cost-plan
links, measurements, progress records and amendments) into cost positions:
contracted, measured and remaining quantity and value per item, either prorated
over the item's cost-plan links ("inside" the plan) or for items that have no
link ("outside" the plan).

Layout:

* ``sitecost.sources``   - declared schemas, table loading, ingestion with quarantine
* ``sitecost.functions`` - column-level helpers: exact decimal arithmetic, report labels
* ``sitecost.operators`` - DataFrame transformations, one per ledger concept
* ``sitecost.plans``     - the reports and summaries, as (spark, path) jobs
* ``sitecost.streaming`` - incremental versions of the ledger aggregates
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
