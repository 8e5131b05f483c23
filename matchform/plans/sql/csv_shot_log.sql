-- uses: shot_csv_scan
SELECT *, NULL::VARCHAR AS competition, NULL::VARCHAR AS season FROM shot_csv_scan
