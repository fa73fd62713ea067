"""Explicit schemas of the tables the library reads and writes.

Every reader uses these schemas instead of inferring types, so that a file
with a missing or retyped column fails loudly instead of drifting.  Times
are UTC instants (``timestamp``), money-like measures are decimals exactly
as the relational model declares them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL: dict[str, str] = {
    "activities": (
        "id bigint, athlete_id bigint, activity_type_id bigint, name string, description string,"
        "activity_date timestamp, start_time timestamp, elapsed_time int, moving_time int, timer_time int,"
        "distance decimal(12,2), elevation_gain decimal(8,1), elevation_loss decimal(8,1),"
        "elevation_low decimal(8,1), elevation_high decimal(8,1), max_grade decimal(5,1),"
        "average_grade decimal(5,1), average_positive_grade decimal(5,1),"
        "average_negative_grade decimal(5,1), max_speed decimal(6,3), average_speed decimal(6,3),"
        "average_elapsed_speed decimal(6,3), max_heart_rate int, average_heart_rate int,"
        "has_heartrate boolean, max_watts int, average_watts int, weighted_average_watts int,"
        "device_watts boolean, total_work int, max_cadence int, average_cadence int, calories int,"
        "max_temperature int, average_temperature int, weather_condition string, humidity int,"
        "wind_speed decimal(5,1), wind_gust decimal(5,1), wind_bearing int,"
        "precipitation_intensity decimal(5,3), precipitation_probability decimal(3,2),"
        "precipitation_type string, cloud_cover decimal(3,2), weather_visibility decimal(5,1), uv_index int,"
        "weather_ozone int, weather_pressure decimal(8,1), apparent_temperature int, dewpoint int,"
        "commute boolean, flagged boolean, with_pet boolean, competition boolean, long_run boolean,"
        "for_a_cause boolean, trainer boolean, manual boolean, private boolean, filename string,"
        "gear_id string, perceived_exertion int, relative_effort int, training_load int, total_steps int,"
        "pool_length int, total_cycles int, jump_count int, intensity decimal(5,2),"
        "average_grade_adjusted_pace decimal(8,3), grade_adjusted_distance decimal(10,1),"
        "dirt_distance decimal(10,1), newly_explored_distance decimal(10,1),"
        "newly_explored_dirt_distance decimal(10,1), carbon_saved decimal(8,2), total_grit decimal(5,1),"
        "average_flow decimal(5,1), map_polyline string, map_summary_polyline string,"
        "start_latitude decimal(10,7), start_longitude decimal(10,7), end_latitude decimal(10,7),"
        "end_longitude decimal(10,7), from_upload boolean, resource_state int, external_id string,"
        "created_at timestamp, updated_at timestamp"
    ),
    "activity_types": (
        "id bigint, name string, category string, description string, created_at timestamp,"
        "updated_at timestamp"
    ),
    "athletes": (
        "id bigint, auth_user_id string, email string, first_name string, last_name string, sex string,"
        "description string, weight decimal(5,1), city string, state string, country string,"
        "health_consent_status string, health_consent_date timestamp, created_at timestamp,"
        "updated_at timestamp, username string, premium boolean, summit boolean, follower_count int,"
        "friend_count int, resource_state int, last_sync_at timestamp, last_successful_sync_at timestamp,"
        "total_syncs int"
    ),
    "gear": (
        "id string, athlete_id bigint, brand_id bigint, model_id bigint, gear_type string, name string,"
        "is_primary boolean, total_distance bigint, retired boolean, created_at timestamp,"
        "updated_at timestamp"
    ),
    "activity_export_rows": (
        "athlete_id bigint, source_file string, line_no int, activity_id string, activity_date string,"
        "activity_name string, activity_type string, activity_description string, elapsed_time string,"
        "distance string, max_heart_rate string, relative_effort string, commute string,"
        "activity_private_note string, activity_gear string, filename string, athlete_weight string,"
        "bike_weight string, elapsed_time_1 string, moving_time string, distance_1 string, max_speed string,"
        "average_speed string, elevation_gain string, elevation_loss string, elevation_low string,"
        "elevation_high string, max_grade string, average_grade string, average_positive_grade string,"
        "average_negative_grade string, max_cadence string, average_cadence string, max_heart_rate_1 string,"
        "average_heart_rate string, max_watts string, average_watts string, calories string,"
        "max_temperature string, average_temperature string, relative_effort_1 string, total_work string,"
        "number_of_runs string, uphill_time string, downhill_time string, other_time string,"
        "perceived_exertion string, type string, start_time string, weighted_average_power string,"
        "power_count string, prefer_perceived_exertion string, perceived_relative_effort string,"
        "commute_1 string, total_weight_lifted string, from_upload string, grade_adjusted_distance string,"
        "weather_observation_time string, weather_condition string, weather_temperature string,"
        "apparent_temperature string, dewpoint string, humidity string, weather_pressure string,"
        "wind_speed string, wind_gust string, wind_bearing string, precipitation_intensity string,"
        "sunrise_time string, sunset_time string, moon_phase string, bike string, gear string,"
        "precipitation_probability string, precipitation_type string, cloud_cover string,"
        "weather_visibility string, uv_index string, weather_ozone string, jump_count string,"
        "total_grit string, average_flow string, flagged string, average_elapsed_speed string,"
        "dirt_distance string, newly_explored_distance string, newly_explored_dirt_distance string,"
        "activity_count string, total_steps string, carbon_saved string, pool_length string,"
        "training_load string, intensity string, average_grade_adjusted_pace string, timer_time string,"
        "total_cycles string, recovery string, with_pet string, competition string, long_run string,"
        "for_a_cause string, media string, trainer string, manual string, private string"
    ),
    "api_activity_payloads": (
        "athlete_id bigint, sync_job_id string, page int, fetched_at timestamp, id bigint, type string,"
        "name string, description string, start_date string, start_date_local string, elapsed_time double,"
        "moving_time double, distance double, average_speed double, max_speed double,"
        "total_elevation_gain double, elev_high double, elev_low double, max_cadence double,"
        "average_cadence double, max_heartrate double, average_heartrate double, has_heartrate boolean,"
        "average_watts double, max_watts double, weighted_average_watts double, device_watts boolean,"
        "calories double, average_temp double, map struct<polyline:string,summary_polyline:string>,"
        "start_latlng array<double>, end_latlng array<double>, commute boolean, upload_id bigint,"
        "flagged boolean, trainer boolean, manual boolean, private boolean, gear_id string,"
        "external_id string, resource_state int"
    ),
    "follow_export_rows": (
        "athlete_id bigint, source_file string, line_no int, other_athlete_id string, follow_status string,"
        "favorite_status string"
    ),
    "account_export_rows": (
        "athlete_id bigint, source_file string, line_no int,"
        "profile struct<profile_athlete_id:string,email_address:string,first_name:string,last_name:string,sex:string,"
        "description:string,weight:string,city:string,state:string,country:string,health_consent_status:string,"
        "health_consent_date:string>, media struct<media_filename:string,media_caption:string>,"
        "reaction struct<parent_type:string,parent_id:string,reaction_type:string,reaction_date:string>,"
        "comment struct<comment:string,comment_date:string>,"
        "goal struct<goal_type:string,activity_type:string,goal:string,start_date:string,end_date:string,"
        "time_period:string>, login struct<ip_address:string,login_source:string,login_datetime:string>,"
        "connected_app struct<enabled_application_name:string>,"
        "route struct<route_name:string,route_filename:string>,"
        "challenge struct<name:string,join_date:string,completed:string>, preference struct<setting:string,value:string>"
    ),
    "api_athlete_payloads": (
        "athlete_id bigint, fetched_at timestamp, id bigint, username string, firstname string, lastname string,"
        "city string, state string, country string, sex string, premium boolean, summit boolean, created_at string,"
        "updated_at string, follower_count int, friend_count int, resource_state int"
    ),
    "sync_jobs": (
        "id string, athlete_id bigint, status string, sync_type string, created_at timestamp,"
        "started_at timestamp, completed_at timestamp, total_activities int, processed_activities int,"
        "failed_activities int, after_date timestamp, before_date timestamp, error_message string,"
        "error_stack string, metadata string, updated_at timestamp"
    ),
    "activity_embeddings": (
        "activity_id bigint, summary string, embedding array<float>, updated_at timestamp"
    ),
    "chat_conversations": (
        "id bigint, athlete_id bigint, conversation_id string, role string, message string,"
        "context_used struct<recentActivities:int,relevantActivities:int>, timestamp timestamp,"
        "conversation_summary string"
    ),
    "ai_profiles": (
        "athlete_id bigint, core_memory string, preferences string"
    ),
    "training_journal": (
        "id string, athlete_id bigint, week_start_date date, week_end_date date, narrative string,"
        "week_stats struct<total_distance_miles:string,total_time_hours:string,activities_count:bigint,avg_pace:string,longest_run_miles:string,elevation_gain_feet:bigint,avg_heart_rate:bigint>,"
        "insights array<struct<type:string,text:string>>, goal_progress string, generation_model string,"
        "generation_timestamp timestamp, updated_at timestamp"
    ),
}

# Fields of one activity object as the remote activity API returns it
# (the payload table minus its landing metadata).
API_ACTIVITY_DDL = (
    "id bigint, type string, name string, description string, start_date string, start_date_local string,"
    "elapsed_time double, moving_time double, distance double, average_speed double, max_speed double,"
    "total_elevation_gain double, elev_high double, elev_low double, max_cadence double,"
    "average_cadence double, max_heartrate double, average_heartrate double, has_heartrate boolean,"
    "average_watts double, max_watts double, weighted_average_watts double, device_watts boolean,"
    "calories double, average_temp double, map struct<polyline:string,summary_polyline:string>,"
    "start_latlng array<double>, end_latlng array<double>, commute boolean, upload_id bigint,"
    "flagged boolean, trainer boolean, manual boolean, private boolean, gear_id string,"
    "external_id string, resource_state int"
)

# Landing metadata carried by every fetched API page row.
API_LANDING_DDL = "athlete_id bigint, sync_job_id string, page int, fetched_at timestamp"

# Fields of one athlete object as the remote API returns it.
API_ATHLETE_DDL = (
    "id bigint, username string, firstname string, lastname string, city string, state string,"
    "country string, sex string, premium boolean, summit boolean, created_at string, updated_at string,"
    "follower_count int, friend_count int, resource_state int"
)


def schema(name: str) -> StructType:
    """The StructType of a known table."""
    return StructType.fromDDL(TABLE_DDL[name])


def api_activity_schema(with_landing: bool = True) -> StructType:
    """Schema of landed API activity rows (optionally without landing metadata)."""
    ddl = (API_LANDING_DDL + ", " + API_ACTIVITY_DDL) if with_landing else API_ACTIVITY_DDL
    return StructType.fromDDL(ddl)


def column_names(name: str) -> list[str]:
    """Column names of a known table, in order, without needing a session."""
    names, depth, current = [], 0, ""
    for ch in TABLE_DDL[name] + ",":
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            if current.strip():
                names.append(current.strip().split()[0])
            current = ""
        else:
            current += ch
    return names
