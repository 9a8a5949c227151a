"""Column expressions shared by operators."""
from voltaic.functions.rows import row_count

__all__ = [ "row_count"]
