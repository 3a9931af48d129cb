-- All rows and columns of regions.
SELECT region_id, region_name FROM regions
