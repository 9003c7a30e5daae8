-- uses: readable_reports
SELECT * FROM readable_reports WHERE file_name GLOB 'combined_monitoring_report_*.json'
