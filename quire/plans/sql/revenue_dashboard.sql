SELECT * FROM dashboard_row
