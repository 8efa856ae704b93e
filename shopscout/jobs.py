"""Registry of jobs, keyed by name."""

from shopscout.plans import (
    analysis,
    catalog_writes,
    clicks,
    exchange,
    forms,
    index,
    listings,
    nearby,
    recall,
    recommend,
    search,
    search_reports,
    shop_writes,
    substring,
    training_data,
)
from shopscout.streaming import changes, index_sync, learning, members, requests

_JOBS = (
    search.search_index_build,
    search.search_relevance,
    search.search_low_price,
    search.search_category_boost,
    search.search_tag_facets,
    search.search_candidates,
    search.search_response,
    search.search_hits_hydrate,
    substring.search_substring,
    substring.search_substring_tag_groups,
    nearby.recommend_nearby,
    nearby.recommend_nearby_approx,
    search_reports.search_zero_hit_keywords,
    search_reports.lexicon_audit,
    search_reports.synonym_gain,
    search_reports.search_generation_compare,
    analysis.name_postings,
    analysis.term_statistics,
    analysis.keyword_terms,
    analysis.keyword_categories,
    analysis.name_match_scores,
    analysis.name_ngram_tokens,
    analysis.name_segmentation_full,
    analysis.phrase_segmentation,
    analysis.tag_postings,
    analysis.tag_facets_approx,
    index.index_documents_build,
    index.index_delta_refresh,
    index.seller_status_reindex,
    index.change_fanout,
    index.index_drift_audit,
    index.search_after_changes,
    listings.shop_listing_pages,
    listings.seller_listing_pages,
    listings.category_listing,
    listings.dashboard_counts,
    listings.shop_lookup,
    listings.shop_reference_audit,
    forms.user_register,
    forms.seller_create,
    forms.category_create,
    forms.login_check,
    forms.seller_status_change,
    shop_writes.shop_create,
    shop_writes.shop_bulk_insert,
    shop_writes.shop_update_full,
    shop_writes.shop_update_selective,
    shop_writes.shop_upsert,
    shop_writes.shop_delete,
    shop_writes.shop_writes_apply,
    catalog_writes.catalog_writes_apply,
    training_data.ratings_file_load,
    training_data.raw_features_file_load,
    training_data.encoded_features_file_load,
    training_data.training_files_import,
    training_data.ratings_file_export,
    training_data.rating_matrix_profile,
    training_data.rating_baseline_rmse,
    recall.als_train,
    recall.als_factors,
    recall.als_tuning,
    recall.als_recall_publish,
    recall.als_recall_sample,
    recall.als_recall_approx,
    recall.als_ranking_quality,
    recall.default_recall_list,
    clicks.click_model_train,
    clicks.click_model_tuning,
    clicks.click_ranking_quality,
    clicks.click_features_encode,
    clicks.raw_features_encode,
    clicks.click_rate_by_bucket,
    clicks.feature_bucket_edges,
    recommend.recall_lists_compact,
    recommend.recall_with_default,
    recommend.recall_hydrate,
    recommend.recall_list_quality,
    recommend.rerank_features,
    recommend.rerank_by_click_rate,
    recommend.recommend_personal,
    recommend.recommend_offline_batch,
    exchange.sql_json_export,
    exchange.catalog_dump_export,
    exchange.catalog_dump_import,
    exchange.catalog_database_import,
    exchange.recall_lists_database_export,
    exchange.index_publish,
    changes.change_feed_parse,
    changes.change_latest,
    changes.shop_replica_stream,
    index_sync.index_sync_stream,
    index_sync.postings_sync_stream,
    index_sync.tag_counts_stream,
    index_sync.search_index_sync_stream,
    requests.search_stream,
    requests.recommend_stream,
    members.user_register_stream,
    learning.ratings_ingest_stream,
    learning.click_scoring_stream,
)

JOBS = {job.__name__: job for job in _JOBS}
