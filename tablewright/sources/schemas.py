"""Declared schemas of the business tables, as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )


MESSAGES = {
    "client_id": "bigint",
    "bulk_campaign_id": "bigint",
    "message_id": "string",
    "event": "string",
    "channel": "string",
    "event_date": "date",
    "created_at": "timestamp",
}

PURCHASES = {
    "client_id": "bigint",
    "quantity": "bigint",
    "price": "double",
    "category_ids": "string",
    "purchase_date": "date",
    "message_id": "string",
}

PATIENT_FEATURES = (
    "age",
    "cholesterol",
    "heart_rate",
    "diabetes",
    "family_history",
    "smoking",
    "obesity",
    "alcohol_consumption",
    "exercise_hours_per_week",
    "diet",
    "previous_heart_problems",
    "medication_use",
    "stress_level",
    "sedentary_hours_per_day",
    "income",
    "bmi",
    "triglycerides",
    "physical_activity_days_per_week",
    "sleep_hours_per_day",
    "blood_sugar",
    "ck_mb",
    "troponin",
    "systolic_blood_pressure",
    "diastolic_blood_pressure",
)

PATIENTS = {
    "row_no": "bigint",
    "upload_file": "string",
    "id": "bigint",
    **dict.fromkeys(PATIENT_FEATURES, "double"),
    "gender": "string",
    "heart_attack_risk": "int",
}

BORROWERS = {
    "children": "bigint",
    "days_employed": "double",
    "education": "string",
    "family_status_id": "int",
    "income_type": "string",
    "debt": "int",
    "total_income": "double",
    "purpose": "string",
}

LISTINGS = {
    "row_no": "bigint",
    "total_images": "int",
    "last_price": "double",
    "total_area": "double",
    "first_day_exposition": "timestamp",
    "rooms": "int",
    "ceiling_height": "double",
    "floors_total": "double",
    "living_area": "double",
    "floor": "int",
    "is_apartment": "boolean",
    "studio": "boolean",
    "open_plan": "boolean",
    "kitchen_area": "double",
    "balcony": "double",
    "locality_name": "string",
    "airports_nearest": "double",
    "citycenters_nearest": "double",
    "parks_around3000": "double",
    "parks_nearest": "double",
    "ponds_around3000": "double",
    "ponds_nearest": "double",
    "days_exposition": "double",
}

FILMS = {
    "row_no": "bigint",
    "title": "string",
    "pu_number": "string",
    "show_start_date": "timestamp",
    "film_type": "string",
    "film_studio": "string",
    "production_country": "string",
    "director": "string",
    "producer": "string",
    "age_restriction": "string",
    "refundable_support": "double",
    "nonrefundable_support": "double",
    "financing_source": "string",
    "budget": "double",
    "ratings": "string",
    "genres": "string",
    "box_office": "double",
}

WELLS = {
    "row_no": "bigint",
    "region_no": "int",
    "well_id": "string",
    "f0": "double",
    "f1": "double",
    "f2": "double",
    "product": "double",
}

CAR_ADS = {
    "date_crawled": "timestamp",
    "price": "bigint",
    "vehicle_type": "string",
    "registration_year": "int",
    "gearbox": "string",
    "power": "int",
    "model": "string",
    "kilometer": "int",
    "registration_month": "int",
    "fuel_type": "string",
    "brand": "string",
    "repaired": "string",
    "date_created": "timestamp",
    "number_of_pictures": "int",
    "postal_code": "int",
    "last_seen": "timestamp",
}

COLLISIONS = {
    "case_id": "string",
    "collision_date": "date",
    "collision_time": "string",
    "intersection": "double",
    "weather_1": "string",
    "collision_damage": "string",
    "primary_collision_factor": "string",
    "road_surface": "string",
    "lighting": "string",
    "county_city_location": "string",
    "county_location": "string",
    "direction": "string",
    "distance": "double",
    "location_type": "string",
    "party_count": "int",
    "pcf_violation_category": "string",
    "type_of_collision": "string",
    "road_condition_1": "string",
    "control_device": "string",
}

PARTIES = {
    "party_id": "bigint",
    "case_id": "string",
    "party_number": "int",
    "party_type": "string",
    "at_fault": "int",
    "insurance_premium": "double",
    "party_sobriety": "string",
    "party_drug_physical": "string",
    "cellphone_in_use": "double",
    "vehicle": "struct<vehicle_type:string,vehicle_transmission:string,vehicle_age:int>",
}

LADLE_LOG = {
    "heat_key": "bigint",
    "source": "string",
    "begin_time": "timestamp",
    "end_time": "timestamp",
    "active_power": "double",
    "reactive_power": "double",
    "temperature": "double",
    "gas": "double",
    "amounts": "array<double>",
    "times": "array<timestamp>",
}

TAXI_ORDERS = {"stand_id": "bigint", "ts": "timestamp", "num_orders": "bigint"}
DOCUMENTS = {"doc_id": "bigint", "text": "string"}
LABELS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
EMBEDDINGS = {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
STARS = {
    "row_no": "bigint",
    "temperature": "bigint",
    "luminosity": "double",
    "radius": "double",
    "absolute_magnitude": "double",
    "star_type": "int",
    "star_color": "string",
}
PHOTOS = {"photo_id": "bigint", "content": "binary"}
PHOTO_LABELS = {
    "row_no": "bigint",
    "photo_id": "bigint",
    "collection": "string",
    "real_age": "int",
    "class_name": "string",
}
BENCHMARK = {"item_id": "bigint", "text": "string"}
PART = {"p_partkey": "bigint", "p_size": "int"}

TABLES: Mapping[str, Schema] = {
    "messages": MESSAGES,
    "purchases": PURCHASES,
    "patients": PATIENTS,
    "borrowers": BORROWERS,
    "listings": LISTINGS,
    "films": FILMS,
    "wells": WELLS,
    "car_ads": CAR_ADS,
    "collisions": COLLISIONS,
    "parties": PARTIES,
    "ladle_log": LADLE_LOG,
    "taxi_orders": TAXI_ORDERS,
    "stars": STARS,
    "photos": PHOTOS,
    "photo_labels": PHOTO_LABELS,
    "documents": DOCUMENTS,
    "benchmark": BENCHMARK,
    "labels": LABELS,
    "embeddings": EMBEDDINGS,
    "part": PART,
}
