"""The long-haul fleet ontology as plain configuration.

Ten entity tables, each keyed by its first column, and seventeen foreign-key relationships.  A
relationship is named after its source entity in snake case, an underscore, and the foreign-key
column without ``_id``.  These are small constants; data rows never pass through here.
"""

from __future__ import annotations

from dataclasses import dataclass

# Entity tables in declaration order, each with its key column.
ENTITY_KEYS: dict[str, str] = {
    "terminals": "terminal_id",
    "trucks": "truck_id",
    "trailers": "trailer_id",
    "drivers": "driver_id",
    "shippers": "customer_id",
    "routes": "route_id",
    "loads": "load_id",
    "trips": "trip_id",
    "maintenance_events": "maintenance_event_id",
    "service_tickets": "service_ticket_id",
}

# Entity name (as in the schema document) of each table.
ENTITY_NAMES: dict[str, str] = {
    "terminals": "Terminal",
    "trucks": "Truck",
    "trailers": "Trailer",
    "drivers": "Driver",
    "shippers": "Customer",
    "routes": "Route",
    "loads": "Load",
    "trips": "Trip",
    "maintenance_events": "MaintenanceEvent",
    "service_tickets": "ServiceTicket",
}


@dataclass(frozen=True)
class Relationship:
    """A named, directed edge from the row holding ``fk_column`` to the row it points at."""

    name: str
    source: str
    fk_column: str
    target: str

    @property
    def source_key(self) -> str:
        return ENTITY_KEYS[self.source]

    @property
    def target_key(self) -> str:
        return ENTITY_KEYS[self.target]


RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("truck_home_terminal", "trucks", "home_terminal_id", "terminals"),
    Relationship("trailer_home_terminal", "trailers", "home_terminal_id", "terminals"),
    Relationship("driver_home_terminal", "drivers", "home_terminal_id", "terminals"),
    Relationship("route_origin_terminal", "routes", "origin_terminal_id", "terminals"),
    Relationship("route_destination_terminal", "routes", "destination_terminal_id", "terminals"),
    Relationship("load_customer", "loads", "customer_id", "shippers"),
    Relationship("load_pickup_terminal", "loads", "pickup_terminal_id", "terminals"),
    Relationship("load_delivery_terminal", "loads", "delivery_terminal_id", "terminals"),
    Relationship("trip_driver", "trips", "driver_id", "drivers"),
    Relationship("trip_truck", "trips", "truck_id", "trucks"),
    Relationship("trip_trailer", "trips", "trailer_id", "trailers"),
    Relationship("trip_load", "trips", "load_id", "loads"),
    Relationship("trip_route", "trips", "route_id", "routes"),
    Relationship("maintenance_event_truck", "maintenance_events", "truck_id", "trucks"),
    Relationship("maintenance_event_terminal", "maintenance_events", "terminal_id", "terminals"),
    Relationship("service_ticket_truck", "service_tickets", "truck_id", "trucks"),
    Relationship("service_ticket_trip", "service_tickets", "trip_id", "trips"),
)

RELATIONSHIPS_BY_NAME: dict[str, Relationship] = {r.name: r for r in RELATIONSHIPS}

# Declared column types of each entity table, in declared order.  List-valued columns are
# stored by loaders as text and typed as arrays by ``sources.ingest``.
ENTITY_SCHEMAS: dict[str, str] = {
    "terminals": "terminal_id string, name string, city string, state string, latitude double, "
                 "longitude double, timezone string, capacity_trucks bigint, "
                 "has_maintenance_bay boolean, address string",
    "trucks": "truck_id string, truck_number string, vin string, make string, model string, "
              "year bigint, odometer_miles bigint, fuel_capacity_gallons double, status string, "
              "home_terminal_id string, next_maintenance_miles bigint, "
              "next_maintenance_type string, last_dot_inspection_date date",
    "trailers": "trailer_id string, trailer_number string, type string, length_ft bigint, "
                "max_weight_lbs bigint, status string, home_terminal_id string, year bigint, "
                "last_inspection_date date",
    "drivers": "driver_id string, employee_id string, first_name string, last_name string, "
               "cdl_number string, cdl_state string, cdl_endorsements string, "
               "cdl_expiration_date date, hire_date date, status string, "
               "home_terminal_id string, phone string, email string, supervisor_email string",
    "shippers": "customer_id string, name string, contact_name string, contact_email string, "
                "contact_phone string, address string, city string, state string, "
                "industry string",
    "routes": "route_id string, route_name string, origin_terminal_id string, "
              "destination_terminal_id string, distance_miles double, estimated_hours double, "
              "estimated_hours_with_stops double, waypoints string, toll_cost_estimate double, "
              "fuel_stops_recommended bigint",
    "loads": "load_id string, load_number string, customer_id string, load_type string, "
             "description string, weight_lbs bigint, required_trailer_type string, "
             "required_endorsements string, pickup_terminal_id string, "
             "delivery_terminal_id string, pickup_window_start timestamp, "
             "pickup_window_end timestamp, delivery_window_start timestamp, "
             "delivery_window_end timestamp, status string, priority string, value_usd double",
    "trips": "trip_id string, trip_number string, driver_id string, truck_id string, "
             "trailer_id string, load_id string, route_id string, status string, "
             "scheduled_departure timestamp, scheduled_arrival timestamp, "
             "actual_departure timestamp, actual_arrival timestamp, current_latitude double, "
             "current_longitude double, odometer_start bigint, odometer_end bigint",
    "maintenance_events": "maintenance_event_id string, truck_id string, terminal_id string, "
                          "maintenance_type string, status string, scheduled_date date, "
                          "completed_date date, odometer_at_service bigint, cost_usd double, "
                          "technician_notes string",
    "service_tickets": "service_ticket_id string, ticket_number string, truck_id string, "
                       "trip_id string, fault_code_spn bigint, fault_code_fmi bigint, "
                       "fault_description string, severity string, status string, "
                       "reported_at timestamp, resolved_at timestamp, latitude double, "
                       "longitude double, repair_notes string, cost_usd double",
}

# Columns holding a list stored as text, and how the typed table reads them:
# "codes" takes the single letters inside quotes, "json" parses a JSON string list.
LIST_COLUMNS: dict[tuple[str, str], str] = {
    ("drivers", "cdl_endorsements"): "codes",
    ("loads", "required_endorsements"): "codes",
    ("routes", "waypoints"): "json",
}
