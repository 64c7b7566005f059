"""Build tiny ledgers row by row for unit tests."""

from decimal import Decimal

from sitecost.sources.schemas import SCHEMAS
from sitecost.sources.tables import Tables


def D(x):
    return None if x is None else Decimal(str(x))


DECIMAL_COLUMNS = {
    name: {f.name for f in schema.fields if f.dataType.typeName() == "decimal"} for name, schema in SCHEMAS.items()
}


class Ledger:
    """Rows per table as dicts; missing columns are NULL."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}

    def add(self, table, **values):
        self.rows[table].append(values)
        return self

    def tables(self, spark) -> Tables:
        frames = {}
        for name, schema in SCHEMAS.items():
            data = []
            for r in self.rows[name]:
                data.append(
                    tuple(D(r.get(f.name)) if f.name in DECIMAL_COLUMNS[name] else r.get(f.name) for f in schema.fields)
                )
            frames[name] = spark.createDataFrame(data, schema)
        return Tables.of(spark, **frames)
