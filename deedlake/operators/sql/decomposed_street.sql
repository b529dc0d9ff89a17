-- strip_accents leaves Hangul syllables composed, so they are split here by the Unicode rule.
CASE WHEN NOT regexp_matches(folded, '\p{Hangul}') THEN folded ELSE array_to_string([
    CASE WHEN n NOT BETWEEN 0 AND 11171 THEN chr(n + 44032)
         ELSE chr(4352 + n // 588) || chr(4449 + n % 588 // 28)
              || CASE WHEN n % 28 > 0 THEN chr(4519 + n % 28) ELSE '' END END
    FOR n IN [unicode(letter) - 44032 FOR letter IN string_split(folded, '')]
], '') END
