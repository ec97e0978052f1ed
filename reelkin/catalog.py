"""Registry of the built-in queries exposed by the CLI."""

from reelkin.plans.batch import exports, jobs, runs
from reelkin.plans.evaluation import diagnostics, holdout, monitoring
from reelkin.plans.graph import groups, walks
from reelkin.plans.intake import audits, groupings, imports
from reelkin.plans.learning import biases, factors, reranker, segments, tastes
from reelkin.plans.models import bundles, counts, similarity
from reelkin.plans.serving import fallback, scores, top_lists, variety
from reelkin.plans.sketches import pairs, summaries
from reelkin.plans.upkeep import merges, served_lists, stored_model
from reelkin.streaming import ratings, serving, viewings

QUERIES = (
    jobs.user_history_job,
    jobs.cooccurrence_job,
    jobs.scoring_job,
    jobs.recommendation_list_job,
    runs.build_model,
    runs.recommend_end_to_end,
    runs.recommend_after_restart,
    runs.recommend_for_requests,
    exports.export_recommendations_ordered,
    exports.export_matrix_ordered,
    audits.validate_input_files,
    audits.audit_saved_matrix,
    audits.missing_lookups,
    groupings.item_neighbors,
    groupings.watched_lists,
    groupings.user_histories,
    imports.import_ratings,
    imports.unpack_histories,
    imports.latest_titles,
    bundles.frequent_item_sets,
    counts.cooccurrence,
    counts.item_totals,
    counts.normalized_matrix,
    counts.capped_history_model,
    counts.time_decayed_model,
    counts.session_cooccurrence,
    similarity.also_watched,
    similarity.next_watched_items,
    similarity.similar_items_cosine,
    similarity.item_association_rules,
    fallback.popular_fallback,
    scores.score_users,
    scores.score_terms,
    scores.recommend,
    scores.unrounded_recommendations,
    scores.neighbor_rating_estimates,
    top_lists.top_recommendations,
    top_lists.explain_best_recommendation,
    top_lists.pruned_model_recommendations,
    top_lists.latest_rating_recommendations,
    top_lists.item_audiences,
    variety.diversified_recommendations,
    variety.starter_items,
    diagnostics.pair_load_profile,
    diagnostics.rounding_loss,
    diagnostics.catalog_exposure,
    holdout.holdout_ranking_quality,
    holdout.neighborhood_size_search,
    monitoring.rating_bursts,
    monitoring.neighbor_drift,
    merges.merge_rating_changes,
    merges.upsert_titles,
    merges.merge_saved_matrices,
    served_lists.refresh_served_lists,
    stored_model.update_model_with_new_ratings,
    stored_model.erase_closed_accounts,
    ratings.stream_user_histories,
    ratings.stream_current_ratings,
    ratings.stream_cooccurrence,
    serving.stream_scoring,
    serving.stream_retire_watched,
    viewings.stream_watch_history,
    viewings.stream_trending_items,
    viewings.stream_verified_ratings,
    groups.item_components,
    groups.item_communities,
    groups.dense_rating_core,
    walks.item_centrality,
    walks.multi_hop_recommendations,
    pairs.approx_frequent_pairs,
    pairs.approx_similar_items,
    pairs.approx_similar_users,
    summaries.approx_item_viewers,
    summaries.approx_neighbor_counts,
    summaries.approx_score_quantiles,
    biases.learned_rating_biases,
    factors.learned_rating_factors,
    reranker.learned_reranker,
    segments.learned_user_segments,
    tastes.learned_item_vectors,
    tastes.learned_watch_recommendations,
)
