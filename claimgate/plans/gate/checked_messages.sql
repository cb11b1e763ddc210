SELECT *, $pinned_errors AS errors FROM $decoded_messages
