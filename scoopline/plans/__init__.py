"""Jobs that write tables: bronze load, full ETL and forecast refresh, document export,
constraint quarantine and keyed merges of ticket batches."""
