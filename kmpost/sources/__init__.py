"""Readers of the input tables (with declared schemas) and writers of derived tables."""

from kmpost.sources.tables import (read_facility_requests, read_milestone_requests, read_point_edits,
                                   read_points, read_rail_lines, read_stations, read_stations_edits,
                                   read_table, table_path, write_table, stream_table)

__all__ = ["read_facility_requests", "read_milestone_requests", "read_point_edits", "read_points",
           "read_rail_lines", "read_stations", "read_stations_edits", "read_table", "table_path", "write_table", "stream_table"]
