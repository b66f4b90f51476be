"""Registry of the queries that run on a data directory, grouped by subject. Used by the CLI to look up queries."""

from pitwall.jobs.convert import convert_logs, convert_results
from pitwall.jobs.exports import (
    combine_laps,
    export_race_sheets,
    reload_exported_drivers,
)
from pitwall.jobs.feed_import import import_race_files
from pitwall.jobs.name_history import player_name_history
from pitwall.jobs.quarantine import (
    log_rejects,
    validate_log_files,
    validate_result_files,
)
from pitwall.jobs.race_store import reconvert_changed_races
from pitwall.jobs.race_tables import export_race_tables
from pitwall.jobs.rankings import recover_race_results, result_corrections
from pitwall.jobs.repair import repair_checkpoint_times
from pitwall.models.collisions import attribute_collisions
from pitwall.models.lap_corrections import corrected_lap_times
from pitwall.models.lap_forecasts import predict_lap_times, predict_pit_calls
from pitwall.models.pace import pace_factors
from pitwall.models.pit_strategy import recommend_pit_strategy
from pitwall.models.race_forecasts import predict_podiums, predict_retirements
from pitwall.models.ratings import elo_ratings, player_strengths
from pitwall.models.styles import driving_styles
from pitwall.models.track_picks import recommend_tracks
from pitwall.models.win_chances import in_race_win_chances
from pitwall.plans.archive.catalogue import race_file_inventory
from pitwall.plans.archive.fields import profile_result_fields
from pitwall.plans.archive.pairing import reconcile_rosters
from pitwall.plans.logs.events import (
    best_lap_time,
    lap_counter_faults,
    start_grid,
    telemetry_events,
)
from pitwall.plans.logs.laps import attribute_pit_events, lap_details
from pitwall.plans.logs.lines import log_sections
from pitwall.plans.logs.preamble import log_drivers, max_fuel, tire_compounds
from pitwall.plans.players.careers import championship_standings, player_careers
from pitwall.plans.players.retention import player_retention
from pitwall.plans.players.rivals import head_to_head, racing_communities
from pitwall.plans.results.classification import audit_rankings, race_classification
from pitwall.plans.results.tables import (
    checkpoint_results,
    decode_checkpoints,
    event_summary,
    fastest_laps,
    lap_results,
    race_results,
    result_drivers,
)
from pitwall.plans.strategy.laps import feed_lap_details
from pitwall.plans.strategy.losses import explain_race_gaps
from pitwall.plans.strategy.stints import strategy_outcomes, tire_stints
from pitwall.plans.strategy.stops import (
    pit_box_locations,
    pit_stops,
    pit_time_loss,
    undercut_attempts,
)
from pitwall.plans.strategy.wear import damage_pace_cost, fuel_range, tire_degradation
from pitwall.plans.timing.battles import close_battles, lead_spells
from pitwall.plans.timing.laps import feed_lap_results, lap_consistency, sector_times
from pitwall.plans.timing.passing import overtakes
from pitwall.plans.timing.quality import feed_completeness, suspected_shortcuts
from pitwall.plans.timing.replay import race_replay
from pitwall.plans.timing.trace import car_state_at_checkpoints, checkpoint_gaps
from pitwall.plans.tracks.activity import activity_rollup, approx_active_players
from pitwall.plans.tracks.outcomes import (
    grid_advantage,
    overtaking_zones,
    retirement_hotspots,
)
from pitwall.plans.tracks.pace import (
    approx_lap_percentiles,
    collision_draft_effect,
    vehicle_balance,
)
from pitwall.plans.tracks.records import (
    ideal_laps,
    track_leaderboards,
    track_record_history,
)
from pitwall.streaming.cars import stream_lap_details, stream_pit_times
from pitwall.streaming.files import stream_convert_logs, stream_convert_results
from pitwall.streaming.hosts import stream_host_load, stream_race_nights
from pitwall.streaming.landing import stream_store_checkpoints
from pitwall.streaming.timing import (
    stream_lap_times,
    stream_personal_bests,
    stream_running_order,
)

QUERY_GROUPS = {
    "Result documents": [
        race_classification,
        audit_rankings,
        event_summary,
        result_drivers,
        race_results,
        fastest_laps,
        checkpoint_results,
        decode_checkpoints,
        lap_results,
    ],
    "Logs": [
        telemetry_events,
        start_grid,
        best_lap_time,
        lap_counter_faults,
        lap_details,
        attribute_pit_events,
        log_sections,
        log_drivers,
        tire_compounds,
        max_fuel,
    ],
    "The file archive": [
        race_file_inventory,
        reconcile_rosters,
        profile_result_fields,
    ],
    "Jobs that write tables": [
        convert_results,
        convert_logs,
        combine_laps,
        export_race_sheets,
        export_race_tables,
        reload_exported_drivers,
        import_race_files,
        player_name_history,
        repair_checkpoint_times,
        validate_result_files,
        validate_log_files,
        log_rejects,
        reconvert_changed_races,
        recover_race_results,
        result_corrections,
    ],
    "Race timing": [
        lead_spells,
        close_battles,
        feed_lap_results,
        sector_times,
        lap_consistency,
        overtakes,
        suspected_shortcuts,
        feed_completeness,
        checkpoint_gaps,
        race_replay,
        car_state_at_checkpoints,
    ],
    "Tires, fuel and pit stops": [
        feed_lap_details,
        tire_stints,
        strategy_outcomes,
        explain_race_gaps,
        pit_stops,
        pit_time_loss,
        pit_box_locations,
        undercut_attempts,
        tire_degradation,
        fuel_range,
        damage_pace_cost,
    ],
    "Tracks": [
        activity_rollup,
        approx_active_players,
        grid_advantage,
        overtaking_zones,
        retirement_hotspots,
        vehicle_balance,
        collision_draft_effect,
        approx_lap_percentiles,
        track_leaderboards,
        track_record_history,
        ideal_laps,
    ],
    "Players": [
        player_careers,
        championship_standings,
        player_retention,
        head_to_head,
        racing_communities,
    ],
    "Ratings and models": [
        attribute_collisions,
        predict_lap_times,
        predict_pit_calls,
        pace_factors,
        corrected_lap_times,
        recommend_pit_strategy,
        predict_podiums,
        predict_retirements,
        in_race_win_chances,
        elo_ratings,
        player_strengths,
        driving_styles,
        recommend_tracks,
    ],
    "Streams": [
        stream_lap_details,
        stream_pit_times,
        stream_convert_results,
        stream_convert_logs,
        stream_host_load,
        stream_race_nights,
        stream_store_checkpoints,
        stream_lap_times,
        stream_personal_bests,
        stream_running_order,
    ],
}

QUERIES = {
    query.__name__: query for queries in QUERY_GROUPS.values() for query in queries
}
