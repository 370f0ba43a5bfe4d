"""Expected output schema for each built-in query."""

RESULT_COLUMNS = {
    "word_count_folded": "word string, total bigint",
    "word_count_folded_job": "word string, total bigint",
    "word_count_letters_job": "word string, total bigint",
    "word_count_alnum_job": "word string, total bigint",
    "tokenize_corpus": "file_path string, line_no bigint, folded string, letters_cased string, "
    "letters string, alnum string",
    "tokenizer_comparison": "word string, folded_total bigint, letters_cased_total bigint, "
    "letters_total bigint, alnum_total bigint, agree boolean",
    "merge_counts": "word string, total bigint",
    "word_count_refresh": "word string, total bigint, previous_total bigint",
    "word_rank_share": "word string, total bigint, place bigint, percentage double, "
    "running_percentage double",
    "top_words_by_language": "lang string, place int, word string, total bigint, "
    "document_count bigint",
    "word_collocations": "first_word string, second_word string, total bigint, pmi double",
    "read_text_folder": "document string, line string",
    "append_corpus": "document string, line_count bigint, char_count bigint",
    "document_profile": "document string, file_count bigint, line_count bigint, "
    "word_count bigint, distinct_words bigint, single_words bigint, top_word string",
    "document_keywords": "document string, place int, word string, occurrences bigint, "
    "score double",
    "inverted_index_folded_job": "word string, index_line string",
    "inverted_index_letters_job": "word string, documents string",
    "merge_postings": "word string, document_count bigint, documents string",
    "inverted_index_refresh": "word string, document_count bigint, documents string",
    "word_document_postings": "word string, document string, occurrences bigint, "
    "document_count bigint",
    "posting_blocks": "word string, block_no int, document_count int, first_document string, "
    "last_document string, documents string",
    "positional_index": "word string, file_path string, line_no bigint, word_no bigint",
    "index_pair_volume": "document string, pair_count bigint, count_bytes bigint, "
    "index_bytes bigint, distinct_pairs bigint, distinct_bytes bigint",
    "search_all_words": "search_id bigint, document string",
    "search_phrase": "search_id bigint, file_path string, match_count bigint, "
    "first_line_no bigint",
    "search_ranked": "search_id bigint, place int, document string, score double",
    "search_spelling_suggestions": "word string, suggestion string, edits int, total bigint",
    "curate_trips": "vendor_id int, pickup_time string, dropoff_time string, passenger_count int, "
    "trip_distance double, payment_type int, total_amount double, pickup_hour int, year string, "
    "month string",
    "curate_trips_by_unit": "vendor_id int, pickup_time string, dropoff_time string, "
    "passenger_count int, trip_distance double, payment_type int, total_amount double, "
    "pickup_hour int, year string, month string",
    "trip_summary": "total_trips bigint, avg_distance double, avg_amount double, "
    "total_revenue double",
    "hourly_traffic": "pickup_hour int, trips bigint, avg_amount double",
    "payment_share": "payment_type int, trips bigint, percentage double",
    "costliest_trips": "pickup_time string, dropoff_time string, passenger_count int, "
    "distance_miles double, total_usd double",
    "hourly_average_for_year": "pickup_hour int, avg_amount double",
    "trip_analytics_job": "report string, total_trips bigint, avg_distance double, "
    "avg_amount double, total_revenue double, pickup_hour int, trips bigint, payment_type int, "
    "percentage double, pickup_time string, dropoff_time string, passenger_count int, "
    "distance_miles double, total_usd double",
    "trip_full_refresh_restart": "year string, month string, trips bigint, revenue double, "
    "exported_trips bigint",
    "read_trips_by_position": "vendorid int, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count int, trip_distance double, "
    "ratecodeid int, store_and_fwd_flag string, pulocationid int, dolocationid int, "
    "payment_type int, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double",
    "replace_trip_months": "year string, month string, trips bigint, revenue double, "
    "reissued boolean",
    "refresh_hourly_traffic": "pickup_hour int, trips bigint, avg_amount double",
    "load_trip_deliveries": "delivery_date date, raw_rows bigint, loaded_trips bigint, "
    "late_trips bigint, months_touched bigint",
    "curate_mixed_fleets": "source_table string, year string, month string, trips bigint, "
    "revenue double, first_pickup string, last_pickup string",
    "reissue_changes": "year string, month string, unchanged bigint, removed bigint, "
    "added bigint, revenue_change double",
    "decode_epoch_units": "raw_time string, row_count bigint, epoch_unit string, "
    "unit_time string, cut_time string",
    "trip_quarantine": "reason string, delivery_date date, vendorid int, "
    "tpep_pickup_datetime string, tpep_dropoff_datetime string, trip_distance double, "
    "total_amount double",
    "raw_trip_profile": "column_name string, row_count bigint, null_count bigint, "
    "distinct_count bigint, min_value double, max_value double",
    "repeated_trips": "pickup_time string, pulocationid bigint, total_amount double, "
    "copies bigint, first_delivery date, last_delivery date",
    "net_revenue_after_voids": "year string, month string, trips bigint, gross_revenue double, "
    "cancelled_trips bigint, net_revenue double",
    "fare_reconciliation": "vendor_id int, gap_cents bigint, trips bigint, percentage double",
    "implausible_trips": "reason string, pickup_time string, dropoff_time string, "
    "duration_seconds bigint, trip_distance double, total_amount double",
    "trip_rollup": "depth int, year string, month string, pickup_hour int, payment_type int, "
    "trips bigint, avg_distance double, avg_amount double, revenue double",
    "daily_revenue_trend": "pulocationid bigint, pickup_date date, trips bigint, revenue double, "
    "week_revenue double, revenue_week_before double",
    "weekday_hour_traffic": "weekday int, pickup_hour int, trips bigint, avg_minutes double, "
    "avg_amount double, miles_per_hour double",
    "costliest_trips_per_zone": "pulocationid bigint, place int, pickup_time string, "
    "dropoff_time string, trip_distance double, total_amount double",
    "amount_percentiles": "pickup_hour int, trips bigint, p50 double, p90 double, p99 double",
    "zone_flows": "pulocationid bigint, dolocationid bigint, pickup_zone string, "
    "dropoff_zone string, trips bigint, revenue double, percentage double",
    "tip_rates": "borough string, pickup_hour int, trips bigint, tipped_trips bigint, "
    "tip_percentage double",
    "peak_concurrent_trips": "pickup_date date, trips bigint, peak_trips bigint, peak_time string",
    "stream_word_count": "word string, total bigint",
    "stream_inverted_index": "word string, document string, occurrences bigint",
    "stream_curate_trips": "vendor_id int, pickup_time string, dropoff_time string, "
    "passenger_count int, trip_distance double, payment_type int, total_amount double, "
    "pickup_hour int, year string, month string",
    "stream_hourly_traffic": "window_start string, trips bigint, revenue double, "
    "avg_amount double",
    "stream_payment_share": "payment_type int, trips bigint, percentage double",
    "stream_costliest_trips": "pickup_time string, dropoff_time string, passenger_count int, "
    "distance_miles double, total_usd double",
    "stream_distinct_trips": "year string, month string, trips bigint, revenue double",
    "stream_zone_busy_spells": "pulocationid bigint, spell_start string, spell_end string, "
    "trips bigint, revenue double",
    "corpus_search_job": "search_id bigint, place int, document string, score double, "
    "matching_lines bigint, matched_words int, file_path string, line_no bigint, snippet string",
    "shareable_trips": "pulocationid bigint, pickup_hour int, trips bigint, shareable bigint, "
    "shareable_miles double, partners bigint",
    "zone_pickup_waits": "dolocationid bigint, dropoff_hour int, dropoffs bigint, followed bigint, "
    "p50_seconds bigint, p90_seconds bigint",
    "trip_catalog_job": "year string, month string, raw_rows bigint, pickup_zones bigint, "
    "trips bigint, revenue double, listed boolean",
    "approx_vocabulary_size": "is_total boolean, shelf string, word_count bigint, "
    "distinct_words bigint",
    "approx_frequent_words": "word string, estimate bigint, corpus_total bigint",
    "approx_word_lookup": "word string, estimate bigint, corpus_total bigint",
    "approx_document_filter": "search_id bigint, document string",
    "approx_amount_percentiles": "pulocationid bigint, trips bigint, p50 double, p90 double, "
    "p99 double",
    "sample_trips_by_hour": "pickup_hour int, pickup_time string, trip_distance double, "
    "total_amount double, weight double",
    "word_centrality": "word string, neighbours bigint, score double",
    "zone_rank": "zone_id bigint, departures bigint, arrivals bigint, score double",
    "zone_travel_times": "from_zone bigint, to_zone bigint, best_seconds bigint, links int, "
    "direct_seconds bigint",
    "zone_communities": "zone_id bigint, trips bigint, area bigint, modularity double",
    "trip_clusters": "cluster_no int, log_miles double, log_minutes double, log_amount double, "
    "trips bigint, squared_error double",
    "fare_model": "trips bigint, base_amount double, per_mile double, per_minute double, "
    "rmse double",
    "trip_duration_model": "pickup_time string, pulocationid bigint, dolocationid bigint, "
    "trip_distance double, duration_seconds bigint, predicted_seconds double",
    "tip_classifier": "pickup_time string, pulocationid bigint, dolocationid bigint, "
    "tipped boolean, probability double",
    "zone_demand_forecast": "locationid bigint, window_start string, trips bigint, "
    "forecast double",
    "subject_classifier": "file_path string, word_count bigint, predicted_subject string",
    "document_topics": "file_path string, word_count bigint, topic int, topic_words string, "
    "purity double",
    "related_documents": "document string, neighbour string, similarity double",
    "word_neighbours": "word string, place int, neighbour string, similarity double",
}
