-- Packages that have no attempt.
SELECT count(*) AS packages_without_attempts
FROM packages ANTI JOIN delivery_attempts USING (package_id)
