WITH RECURSIVE placed AS (
    SELECT * FROM {{dealer_positions}} WHERE dealer_name <> ''
), neighbours AS (
    SELECT a.dealer_name, b.dealer_name AS neighbour
    FROM placed AS a JOIN placed AS b ON {{great_circle_km}} <= 25
), reached AS (
    SELECT dealer_name, dealer_name AS origin
    FROM neighbours
    GROUP BY dealer_name
    HAVING dealer_name = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (dealer_name)
), members AS (
    SELECT dealer_name, min(origin) AS area FROM reached GROUP BY dealer_name
), areas AS (
    SELECT area, count(DISTINCT dealer_name) AS area_dealers,
           count(DISTINCT nullif(offer_url, '')) AS area_cars
    FROM members LEFT JOIN offer_history ON creator_name = dealer_name
    GROUP BY area
)
SELECT * FROM members JOIN areas USING (area)
