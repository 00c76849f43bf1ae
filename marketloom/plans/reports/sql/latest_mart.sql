-- The mart's last quarter.
-- uses: opportunity_mart
FROM opportunity_mart QUALIFY period_id = max(period_id) OVER ()
