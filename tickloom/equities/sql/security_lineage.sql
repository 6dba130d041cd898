WITH RECURSIVE issuers AS (
    SELECT DISTINCT permno, left(ncusip, 6) AS issuer FROM keyed_names WHERE regexp_matches(ncusip, '^[^ ]{6}')
), reached(permno, kin) AS (
    SELECT permno, permno FROM keyed_names
    UNION
    SELECT r.permno, b.permno
    FROM reached r JOIN issuers a ON a.permno = r.kin JOIN issuers b ON b.issuer = a.issuer
)
SELECT permno, min(kin) AS family, count(DISTINCT kin) AS family_size FROM reached GROUP BY permno
