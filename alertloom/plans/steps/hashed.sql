-- Adds the `bucket_no` of `term`: 32-bit MurmurHash3 with seed 42, modulo 65,536.
WITH encoded AS (
    SELECT DISTINCT term, hex(encode(term)) || '00000000' AS digits, strlen(term) AS size FROM input
),
blocks AS (
    -- Little-endian blocks of four bytes. The last holds the zero to three bytes left over.
    SELECT term, size,
        [
            ('0x' || digits[i + 7:i + 8] || digits[i + 5:i + 6] || digits[i + 3:i + 4]
                || digits[i + 1:i + 2])::UBIGINT::HUGEINT
            FOR i IN range(0, 2 * size + 1, 8)
        ]
        .list_transform(lambda k: k * 3432918353 % 4294967296)
        .list_transform(lambda k: (k * 32768 + k // 131072) * 461845907 % 4294967296) AS scrambled
    FROM encoded
),
mixed AS (
    SELECT term,
        list_reduce(
            list_prepend(42::HUGEINT, scrambled[:size // 4]),
            lambda h, k: ((xor(h, k) * 8192 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296
        ).xor(scrambled[-1]).xor(size) AS h
    FROM blocks
),
once AS (SELECT term, xor(h, h >> 16) * 2246822507 % 4294967296 AS h FROM mixed),
twice AS (SELECT term, xor(h, h >> 13) * 3266489909 % 4294967296 AS h FROM once)
SELECT input.*, (xor(h, h >> 16) % 65536)::INT AS bucket_no FROM input JOIN twice USING (term)
