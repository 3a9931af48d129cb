"""Reading the six tables, publishing job output, and the ingestion jobs."""

from tillroll.sources.dataset import TABLES, bind_dataset, dataset_row_counts, read_table
from tillroll.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "TABLES", "bind_dataset", "dataset_row_counts", "read_table"]
