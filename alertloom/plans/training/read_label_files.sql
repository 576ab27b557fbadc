SELECT * EXCLUDE (delivered_at, record_no) FROM {label_files | label_records}
