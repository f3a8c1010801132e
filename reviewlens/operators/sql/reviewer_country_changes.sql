-- Profiles with more than one non-NULL country: reviews per (profile, country) and the profile's country count.
WITH pairs AS (
    SELECT profile_link, country, CAST(count(*) AS BIGINT) AS reviews
    FROM clean_reviews WHERE profile_link IS NOT NULL AND country IS NOT NULL
    GROUP BY profile_link, country
),
counts AS (
    SELECT profile_link, CAST(count(*) AS BIGINT) AS countries FROM pairs GROUP BY profile_link
)
SELECT p.profile_link, p.country, p.reviews, c.countries
FROM pairs p JOIN counts c USING (profile_link) WHERE c.countries > 1
