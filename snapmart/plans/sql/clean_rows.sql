-- Clean rows of every landed Parquet record (one per source_path, row_position),
-- with the processing stamp pinned to 2024-07-01 00:00:00 UTC.
WITH dedup AS (
    SELECT * EXCLUDE (copy_no)
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_path, row_position ORDER BY landed_at) AS copy_no
        FROM quote_rows
    )
    WHERE copy_no = 1
),
typed AS (
    SELECT
        source_path, row_position, fetch_id, vs_currency, fetched_at, landed_at, id,
        symbol AS raw_symbol, name AS raw_name, image,
        {num:current_price} AS current_price,
        {num:market_cap} AS market_cap,
        {num:market_cap_rank} AS rank_d,
        {num:total_volume} AS total_volume,
        {num:high_24h} AS high_24h,
        {num:low_24h} AS low_24h,
        {num:price_change_24h} AS price_change_24h,
        {num:price_change_percentage_24h} AS price_change_percentage_24h,
        {num:market_cap_change_24h} AS market_cap_change_24h,
        {num:market_cap_change_percentage_24h} AS market_cap_change_percentage_24h,
        {num:circulating_supply} AS circulating_supply,
        {num:total_supply} AS total_supply_d,
        {num:max_supply} AS max_supply_d,
        {num:ath} AS ath,
        CASE WHEN isnan(ath_change_percentage) THEN NULL ELSE ath_change_percentage END AS ath_change_percentage,
        ath_date AS ath_date_t,
        {num:atl} AS atl,
        CASE WHEN isnan(atl_change_percentage) THEN NULL ELSE atl_change_percentage END AS atl_change_percentage,
        atl_date AS atl_date_t,
        last_updated AS last_updated_t,
        price_change_percentage_7d_in_currency, price_change_percentage_30d_in_currency, roi
    FROM dedup
),
clean AS (
    SELECT
        source_path, row_position, fetch_id, vs_currency, fetched_at, landed_at, id,
        upper(raw_symbol) AS symbol,
        regexp_replace(raw_name, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g') AS name,
        image, current_price, market_cap,
        coalesce(TRY_CAST(trunc(rank_d) AS INTEGER), 999) AS market_cap_rank,
        total_volume, high_24h, low_24h, price_change_24h, price_change_percentage_24h,
        market_cap_change_24h, market_cap_change_percentage_24h, circulating_supply,
        coalesce(total_supply_d, 0.0) AS total_supply,
        coalesce(max_supply_d, 0.0) AS max_supply,
        ath, ath_change_percentage,
        TRY_CAST(ath_date_t AS TIMESTAMPTZ) AS ath_date,
        atl, atl_change_percentage,
        TRY_CAST(atl_date_t AS TIMESTAMPTZ) AS atl_date,
        TRY_CAST(last_updated_t AS TIMESTAMPTZ) AS last_updated,
        CASE
            WHEN coalesce(TRY_CAST(trunc(rank_d) AS INTEGER), 999) >= 999 THEN 'unranked'
            WHEN coalesce(TRY_CAST(trunc(rank_d) AS INTEGER), 999) <= 10 THEN 'large_cap'
            WHEN coalesce(TRY_CAST(trunc(rank_d) AS INTEGER), 999) <= 50 THEN 'mid_cap'
            ELSE 'small_cap'
        END AS market_cap_category,
        CASE WHEN current_price > 0 THEN (high_24h - low_24h) / current_price * 100 ELSE 0.0 END AS price_volatility_24h,
        CASE WHEN ath > 0 THEN (current_price - ath) / ath * 100 ELSE 0.0 END AS distance_from_ath_pct,
        CASE WHEN market_cap > 0 THEN total_volume / market_cap ELSE 0.0 END AS volume_to_mcap_ratio,
        TIMESTAMPTZ '2024-07-01 00:00:00+00' AS processed_at,
        ('0x' || substr(md5(coalesce(id, '') || chr(31) || coalesce(raw_symbol, '')), 1, 15))::BIGINT AS record_hash,
        price_change_percentage_7d_in_currency, price_change_percentage_30d_in_currency, roi
    FROM typed
)
