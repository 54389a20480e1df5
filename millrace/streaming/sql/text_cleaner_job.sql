SELECT * FROM ${route_records}
