SELECT partition_no, offset_no, key_text, status, id, created_at, text FROM {bus_records | decoded}
