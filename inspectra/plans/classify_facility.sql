SELECT ingest_seq, facility_type, CASE
    WHEN facility_type IS NULL THEN 'unknown'
    WHEN regexp_matches(lower(facility_type), 'restaurant|restu') THEN 'restaurant'
    WHEN regexp_matches(lower(facility_type), 'daycare|after school|children.*services|1023|combo') THEN 'daycare'
    WHEN regexp_matches(lower(facility_type), 'school|cafeteria|university|college') THEN 'school'
    WHEN regexp_matches(lower(facility_type), 'grocery|taqueria|butcher') THEN 'grocery store'
    WHEN regexp_matches(lower(facility_type), 'bakery|pastry') THEN 'bakery'
    WHEN regexp_matches(lower(facility_type), 'coffee|tea|cafe') THEN 'coffee shop'
    WHEN regexp_matches(lower(facility_type), 'ice cream|paleteria|frozen dessert|gelato') THEN 'ice cream'
    WHEN regexp_matches(lower(facility_type), 'tavern|bar|liquor|lounge') THEN 'tavern/bar'
    WHEN regexp_matches(lower(facility_type), 'mobile|push cart|vending machine') THEN 'mobile vendor'
    WHEN regexp_matches(lower(facility_type), 'chur') THEN 'church'
    WHEN regexp_matches(lower(facility_type), 'banquet|cater|event|venue') THEN 'event/catering'
    WHEN regexp_matches(lower(facility_type), 'shared kitchen|commissary') THEN 'shared kitchen'
    WHEN regexp_matches(lower(facility_type), 'hospital|nursing|rehab|senior|care') THEN 'healthcare'
    WHEN regexp_matches(lower(facility_type), 'convenience|dollar|store|retail') THEN 'retail store'
    WHEN regexp_matches(lower(facility_type), 'gym|fitness|health club|nutrition') THEN 'fitness'
    ELSE 'other' END AS facility_category
FROM inspection_feed
