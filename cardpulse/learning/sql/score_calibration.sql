-- An isotonic fit is the maximum over earlier starts of the minimum over later ends of the pooled rate.
WITH points AS (
    SELECT life_event, floor(score)::INT AS score_point, count(*) AS offers, sum(converted)::BIGINT AS conversions
    FROM scored_offers
    GROUP BY ALL
), stretches AS (
    SELECT a.score_point AS start, b.*, sum(b.conversions) OVER so_far / sum(b.offers) OVER so_far AS pooled
    FROM points a
    JOIN points b ON a.life_event = b.life_event AND a.score_point <= b.score_point
    WINDOW so_far AS (PARTITION BY a.life_event, a.score_point ORDER BY b.score_point)
)
SELECT life_event, score_point, offers, conversions, max(lowest) AS probability
FROM (SELECT *, min(pooled) OVER (PARTITION BY life_event, start ORDER BY score_point DESC) AS lowest FROM stretches)
GROUP BY ALL
