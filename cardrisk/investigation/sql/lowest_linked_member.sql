-- For rows of (member, link) named `links`: the lowest member that a chain of shared links leads to.
WITH RECURSIVE reached (member, lowest) USING KEY (member) AS (
    SELECT DISTINCT member, member FROM links
    UNION ALL
    SELECT links.member, min(offers.lowest)
    FROM (SELECT link, min(lowest) AS lowest FROM reached JOIN links USING (member) GROUP BY link) AS offers
    JOIN links USING (link)
    JOIN recurring.reached AS known ON known.member = links.member AND offers.lowest < known.lowest
    GROUP BY links.member
)
SELECT * FROM reached
