"""Sources and sinks: delivered tables, delimited files, typed ingest, late lines, outputs."""

from climaspark.sources.delimited import (
    scan_csv_inferred,
    scan_csv_schema,
    scan_delimited_text,
    scan_stations,
)
from climaspark.sources.late_lines import (
    accepted_lines,
    classify_lines,
    lines_by_file,
    rejected_lines,
)
from climaspark.sources.sinks import (
    new_output_dir,
    read_text_lines,
    shared_dir,
    write_single_file,
    write_table,
)
from climaspark.sources.tables import SCHEMAS, read_table
from climaspark.sources.targets import forecast_targets, profile_times

__all__ = [
    "SCHEMAS",
    "accepted_lines",
    "classify_lines",
    "forecast_targets",
    "lines_by_file",
    "new_output_dir",
    "profile_times",
    "read_table",
    "read_text_lines",
    "rejected_lines",
    "scan_csv_inferred",
    "scan_csv_schema",
    "scan_delimited_text",
    "scan_stations",
    "shared_dir",
    "write_single_file",
    "write_table",
]
