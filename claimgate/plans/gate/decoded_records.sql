-- The rows of a table named `encoded`, with raw_value decoded as contract version 1 (id 7) or 2 (id 12).
WITH RECURSIVE
framed AS (
    SELECT *, coalesce(octet_length(raw_value) > 5 AND hex(raw_value) LIKE '00%', false) AS magic_ok,
        if(magic_ok, ('0x' || substr(hex(raw_value), 3, 8))::BIGINT, NULL) AS schema_id,
        CASE schema_id WHEN 7 THEN 1 WHEN 12 THEN 2 END AS schema_version
    FROM encoded
),
-- Each step takes one value off the front of the remaining hex digits, until one is broken or missing.
walk(raw_value, rest, parts) AS (
    SELECT DISTINCT raw_value, substr(hex(raw_value), 11), []::VARCHAR[] FROM framed WHERE schema_version IS NOT NULL
    UNION ALL
    SELECT raw_value, substr(rest, used::INT + 1), list_append(parts, CASE kind
        WHEN 'double' THEN left(rest, 16)
        WHEN 'text' THEN substr(rest, len(varint) + 1, 2 * number::INT)
        ELSE number::VARCHAR END)
    FROM (
        SELECT *, if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS number,
            CASE kind WHEN 'double' THEN 16 WHEN 'text' THEN len(varint) + 2 * number ELSE len(varint) END AS used
        FROM (
            SELECT *, list_sum([
                (('0x' || substr(varint, 2 * i + 1, 2))::INT % 128)::HUGEINT << (7 * i) FOR i IN range(len(varint) // 2)
            ]) AS zigzag
            FROM (
                SELECT *, regexp_extract(rest, '^([89A-F].){0,9}[0-7].') AS varint,
                    string_split('text text text text int double text int long int text', ' ')[len(parts) + 1] AS kind
                FROM walk)))
    WHERE used <= len(rest) AND CASE kind
        WHEN 'double' THEN true
        WHEN 'text' THEN number >= 0
        WHEN 'int' THEN len(varint) <= 10 AND zigzag < 1::HUGEINT << 32
        WHEN 'long' THEN zigzag < 1::HUGEINT << 64 END
),
walked AS (
    SELECT raw_value, arg_max(parts, len(parts)) AS p FROM walk GROUP BY raw_value
),
typed AS (
    SELECT framed.*, [try(decode(unhex(part))) FOR part IN p] AS texts,
        try(('0x' || array_to_string([substr(p[6], i, 2) FOR i IN range(15, 0, -2)], ''))::UBIGINT) AS bits,
        ((bits >> 52) & 2047)::INT AS exponent, (bits & ((1::UBIGINT << 52) - 1)) / pow(2, 52) AS fraction,
        try_cast(p[5] AS INT) AS status_index, try_cast(p[8] AS INT) AS days, try_cast(p[9] AS BIGINT) AS millis,
        coalesce(texts[1] || texts[2] || texts[3] || texts[4] || texts[7] IS NOT NULL
            AND status_index BETWEEN 0 AND 3
            AND days BETWEEN -719162 AND 2932896
            AND millis BETWEEN -62135596800000 AND 253402300799999
            AND (schema_version = 1 OR p[10] = '0' OR p[10] = '1' AND texts[11] IS NOT NULL), false) AS sound,
        p[10] = '1' AS has_place
    FROM framed LEFT JOIN walked USING (raw_value)
)
SELECT * EXCLUDE (texts, bits, exponent, fraction, status_index, days, millis, sound, has_place),
    CASE WHEN NOT magic_ok THEN 'bad_magic_byte'
        WHEN schema_version IS NULL THEN 'schema_id_mismatch'
        WHEN NOT sound THEN 'avro_decode_failed' END AS decode_error,
    unnest(CASE WHEN sound THEN {
        claim_event_id: texts[1], claim_id: texts[2], member_id: texts[3], provider_id: texts[4],
        claim_status: ['SUBMITTED', 'APPROVED', 'DENIED', 'PENDING_REVIEW'][status_index + 1],
        claim_amount: if(bits >> 63 = 1, -1, 1) * CASE exponent
            WHEN 2047 THEN if(fraction = 0, 'inf', 'nan')::DOUBLE
            WHEN 0 THEN fraction * pow(2, -1022)
            ELSE (1 + fraction) * pow(2, exponent - 1023) END,
        diagnosis_code: texts[7], service_date: DATE '1970-01-01' + days, event_ts: make_timestamptz(millis * 1000),
        place_of_service: if(schema_version = 2 AND has_place, texts[11], NULL)
    } END)
FROM typed
