WITH encoded AS (FROM claim_messages) FROM $decoded_records
