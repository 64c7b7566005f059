"""DataFrame transformations over the ledger, one module per ledger concept."""
