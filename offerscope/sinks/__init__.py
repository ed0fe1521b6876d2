"""Writers for CSV exports, catalog tables and the table store that incremental jobs update."""
