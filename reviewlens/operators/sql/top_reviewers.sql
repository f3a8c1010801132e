-- The ten rows with the largest profile review total.
SELECT reviewer_name, review_count FROM clean_reviews ORDER BY review_count DESC NULLS LAST, reviewer_name NULLS LAST LIMIT 10
