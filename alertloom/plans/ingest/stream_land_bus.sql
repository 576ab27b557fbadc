SELECT partition_no, count(*) AS record_count,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    last_offset - first_offset - record_count + 1 AS missing_offsets,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM bus_records
GROUP BY partition_no
