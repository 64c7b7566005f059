"""Column-level helpers: exact decimal arithmetic and report labels."""
