"""Reference SQL for the queries in `network`."""

from skylag.plans.common_sql import all_not_null

FEWEST_LEGS_BETWEEN_AIRPORTS = f"""
    WITH RECURSIVE routes AS MATERIALIZED (
        SELECT DISTINCT unique_carrier, origin, dest FROM flights
        WHERE {all_not_null("unique_carrier, origin, dest")}),
    chains(unique_carrier, origin, dest, legs) USING KEY (unique_carrier, origin, dest) AS (
        SELECT *, 1 FROM routes
        UNION ALL
        SELECT DISTINCT c.unique_carrier, c.origin, r.dest, c.legs + 1
        FROM chains c JOIN routes r ON r.unique_carrier = c.unique_carrier AND r.origin = c.dest
        ANTI JOIN recurring.chains known ON known.unique_carrier = c.unique_carrier
            AND known.origin = c.origin AND known.dest = r.dest)
    SELECT * FROM chains WHERE origin <> dest"""
