-- An expression: the errors of a decoded record when only contract version 2 is accepted.
CASE WHEN schema_version = 1 THEN 'schema_id_mismatch' ELSE coalesce(decode_error, $broken_rules) END
