-- The floor and the recommendation of each tier.
SELECT * FROM (
    VALUES (85::DOUBLE, 'Very High', 'Prioritize for near-term market expansion review'),
        (70, 'High', 'Strong candidate for sales and lending opportunity analysis'),
        (55, 'Moderate', 'Monitor and compare against neighboring counties/industries'),
        (40, 'Watchlist', 'Watchlist only; needs stronger growth or lending signal'),
        (0, 'Low', 'Low priority under current scoring version')
) tiers(score_floor, opportunity_tier, recommendation)
