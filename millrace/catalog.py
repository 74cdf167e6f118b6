"""Registry of the jobs and raw file formats available from the CLI."""

from millrace.audit import (
    action_plans,
    executions,
    idempotency,
    job_runs,
    metrics,
    trail,
)
from millrace.cards import catalog as cards
from millrace.cards import duels
from millrace.crashes import hotspots, report, tours
from millrace.decisions import knapsack, loans, time_budgets
from millrace.events import backfill, reconciliation, reports, synthetic, windows
from millrace.fitting import curves
from millrace.graphs import components, edges, grids, paths
from millrace.images import classifier, folder, generator, layers
from millrace.learning import clustering, features, logistic, molecules, trees
from millrace.linalg import products, vectors
from millrace.operators import profiling
from millrace.population import demography, maps, predator_prey, sheets, trends
from millrace.questions import items, prompts, scoring
from millrace.schemas import conformance, registry, validity
from millrace.sources import tables
from millrace.streaming import delivery, ingest, repeats, throughput
from millrace.streaming import windows as window_streams
from millrace.text import books, compression, terms
from millrace.topics import monitoring, upkeep
from millrace.warehouse import encoding, preview, writes

FILE_FORMATS = {
    "assays": molecules.read_assay_files,
    "audit": trail.read_archive,
    "books": books.read_books,
    "cards": cards.read_dump,
    "crashes": report.read_crash_export,
    "images": folder.read_image_folder,
    "offers": loans.read_offer_files,
    "photos": folder.read_photo_folder,
    "sheets": sheets.read_sheet_files,
}

JOBS = {
    "stream-ingest": ingest.start_event_ingest,
    "stream-dead-letters": ingest.start_event_routing,
    "stream-sliding-windows": window_streams.start_sliding_windows,
    "stream-closed-windows": window_streams.start_closed_windows,
    "stream-lag": throughput.start_lag_monitor,
    "stream-delivery": delivery.start_delivery,
    "stream-repeats": repeats.watch_archive_for_duplicates,
    "events-generate": synthetic.generate_load,
    "events-backfill": backfill.backfill_events,
    "events-reconcile": reconciliation.reconcile_load,
    "events-merge": windows.merge_daily_loads,
    "events-daily-totals": reports.compute_daily_totals,
    "events-top-types": reports.get_top_event_types,
    "events-lag-quantiles": reports.approximate_lag_quantiles,
    "topics-peek": upkeep.peek,
    "topics-compact": upkeep.compact_log,
    "topics-expire": upkeep.expire_messages,
    "topics-backlog": monitoring.compute_hourly_backlog,
    "topics-reconcile": monitoring.reconcile_produced,
    "topics-dashboard": monitoring.publish_dashboard,
    "schemas-registry": registry.build_registry,
    "schemas-changes": registry.diff_schema_fields,
    "schemas-validate": conformance.validate_messages,
    "schemas-validity": validity.build_validity_report,
    "schemas-as-of": conformance.join_schemas_as_of,
    "audit-archive": trail.archive_audit_log,
    "audit-keys": idempotency.compute_idempotency_keys,
    "audit-cached-results": idempotency.get_cached_results,
    "audit-metrics": metrics.compute_labelled_metrics,
    "audit-latency": metrics.build_latency_histogram,
    "audit-active-jobs": job_runs.count_active_jobs,
    "audit-sla": job_runs.build_sla_report,
    "audit-run-times": job_runs.build_run_time_histogram,
    "audit-job-topics": job_runs.get_topic_relations,
    "audit-plans": action_plans.extract_plans,
    "audit-check-actions": action_plans.validate_actions,
    "audit-trace-plans": executions.trace_plans,
    "audit-request-ids": idempotency.assign_request_ids,
    "warehouse-apply-writes": writes.apply_writes,
    "warehouse-preview": preview.preview_query,
    "warehouse-encode-nations": encoding.encode_nations,
    "table-compact": tables.compact_table,
    "table-profile": profiling.column_profile,
    "table-profile-approximately": profiling.approximate_column_profile,
    "table-histogram": profiling.histogram,
    "table-box-plot": profiling.box_plot,
    "table-correlations": profiling.correlation_matrix,
    "cards-load": cards.load_catalog,
    "cards-rarity": cards.summarize_rarity_by_class,
    "cards-duels": duels.decide_duels,
    "cards-standings": duels.compute_duel_standings,
    "crashes-charts": report.write_chart_counts,
    "crashes-map": report.get_map_points,
    "crashes-clusters": hotspots.cluster_locations,
    "crashes-tour-legs": tours.compute_tour_legs,
    "crashes-tour-lengths": tours.compute_tour_lengths,
    "crashes-short-tours": tours.search_tours,
    "population-load": sheets.write_long_table,
    "population-survival": demography.compute_survival_rates,
    "population-fertility": demography.compute_fertility_rates,
    "population-sex-ratios": demography.compute_sex_ratios,
    "population-projection": demography.project_population,
    "population-trends": trends.fit_trends,
    "population-trend-errors": trends.compute_trend_errors,
    "population-pair-series": trends.unpivot_paired_series,
    "population-predator-prey": predator_prey.fit_predator_prey,
    "population-map": maps.build_choropleth,
    "books-keywords": books.extract_chapter_keywords,
    "books-tfidf": books.compute_chapter_tfidf,
    "books-verbs": books.extract_hero_verbs,
    "documents-words": terms.count_words,
    "documents-tfidf": terms.top_tfidf_terms,
    "documents-prefix-code": compression.build_corpus_huffman_code,
    "documents-compression": compression.compute_compression_ratios,
    "molecules-split": molecules.build_training_table,
    "molecules-examples": molecules.molecule_examples,
    "learn-features": features.rank_features,
    "learn-trees": trees.compare_trees,
    "learn-screening": trees.screen_for_recall,
    "learn-surfaces": trees.decision_surfaces,
    "learn-curves": logistic.full_batch_curves,
    "learn-stochastic": logistic.train_sgd,
    "learn-sweep": logistic.sweep_optimizers,
    "learn-nearest-centroid": clustering.nearest_class_centroids,
    "fit-rational": curves.fit_rational,
    "fit-linear-grid": curves.search_linear_grid,
    "fit-rational-grid": curves.search_rational_grid,
    "fit-candidates": curves.score_candidates,
    "loans-rank": loans.rank_offers,
    "loans-pareto": loans.get_pareto_optimal_offers,
    "loans-concessions": loans.get_best_offer_per_bank,
    "loans-bounds": loans.get_cheapest_offers_under_bounds,
    "budgets-hours": time_budgets.allocate_hours,
    "budgets-knapsack": knapsack.solve_knapsacks,
    "graph-adjacency": edges.build_adjacency_lists,
    "graph-adjacency-pages": edges.build_adjacency_pages,
    "graph-components": components.connected_components,
    "graph-hops": paths.find_bfs_paths,
    "graph-distances": paths.compute_weighted_distances,
    "graph-grids": grids.compute_grid_path_lengths,
    "matrix-product": products.sparse_product,
    "matrix-gram": products.gram_matrix,
    "matrix-row-reductions": vectors.reduce_vectors,
    "images-load": folder.load_labelled_images,
    "images-convolve": layers.convolve,
    "images-pool": layers.pool,
    "images-classifier": classifier.train_classifier,
    "images-transfer": classifier.train_on_frozen_features,
    "images-generator": generator.train_generator,
    "questions-sample": items.evaluation_sample,
    "questions-prompts": prompts.validation_prompts,
    "questions-finetune-set": prompts.build_finetune_set,
    "questions-tokens": prompts.padded_token_ids,
    "questions-score": scoring.score_questions,
    "questions-compare": scoring.compare_techniques,
}
