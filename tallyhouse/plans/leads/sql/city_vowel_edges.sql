SELECT DISTINCT city, ltrim(city, 'aeiouAEIOU') <> city AS starts_with_vowel,
       rtrim(city, 'aeiouAEIOU') <> city AS ends_with_vowel
FROM leads
WHERE city IS NOT NULL
