-- The venue-name lookup, unchanged.
SELECT exchange_name_original, exchange_name_new FROM exchange_names
