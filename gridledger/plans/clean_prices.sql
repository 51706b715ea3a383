-- Clean regional prices in DuckDB SQL over the split landing tables: the raw price rows
-- of the price feed that pass validation, one newest row per region and interval.
WITH raw AS (
    SELECT p.*, f.file_name, f.file_path, f.landed_at
    FROM price_feed p
    JOIN feed_files f ON p.file_id = f.file_id AND f.feed = 'dispatch_intervals'
),
valid AS (
    SELECT
        interval_datetime,
        upper(trim(region_id)) AS region_id,
        rrp,
        total_demand_mw,
        scheduled_generation_mw,
        file_name,
        file_path,
        landed_at
    FROM raw
    WHERE bad_record IS NULL
      AND interval_datetime IS NOT NULL
      AND region_id IS NOT NULL AND trim(region_id) <> ''
      AND NOT coalesce(isnan(rrp) OR isinf(rrp), false)
      AND NOT coalesce(isnan(total_demand_mw) OR isinf(total_demand_mw), false)
      AND NOT coalesce(isnan(scheduled_generation_mw) OR isinf(scheduled_generation_mw), false)
      AND epoch_us(interval_datetime) % 300000000 = 0
      AND upper(trim(region_id)) IN ('NSW1', 'QLD1', 'VIC1', 'SA1', 'TAS1')
),
clean_prices AS (
    SELECT * EXCLUDE (rn)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY region_id, interval_datetime
            ORDER BY landed_at DESC NULLS LAST, file_name DESC NULLS LAST, file_path DESC NULLS LAST,
                     rrp DESC NULLS LAST, total_demand_mw DESC NULLS LAST,
                     scheduled_generation_mw DESC NULLS LAST
        ) AS rn
        FROM valid
    )
    WHERE rn = 1
)
