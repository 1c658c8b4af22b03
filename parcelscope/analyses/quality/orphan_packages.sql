-- Packages whose route does not exist.
SELECT count(*) AS orphan_packages
FROM packages ANTI JOIN routes USING (route_id)
