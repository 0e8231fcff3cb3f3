-- The large cities whose country is known without any evidence from the data.
SELECT city_country, unnest(cities) AS city_name
FROM (VALUES
    ('France', ['Paris', 'Lyon', 'Nice', 'Marseille', 'Bordeaux', 'Toulouse', 'Nantes',
                'Strasbourg', 'Montpellier', 'Rennes']),
    ('Germany', ['Berlin', 'Munich', 'Hamburg', 'Frankfurt', 'Cologne', 'Stuttgart', 'Düsseldorf',
                 'Leipzig', 'Dresden', 'Nuremberg']),
    ('Netherlands', ['Amsterdam', 'Rotterdam', 'Utrecht', 'The Hague', 'Eindhoven', 'Groningen']),
    ('Switzerland', ['Zurich', 'Geneva', 'Bern', 'Lausanne', 'Lucerne', 'Basel']),
    ('Spain', ['Madrid', 'Barcelona', 'Valencia', 'Seville', 'Bilbao', 'Malaga', 'Zaragoza',
               'Palma', 'Alicante']),
    ('Italy', ['Rome', 'Milan', 'Naples', 'Turin', 'Florence', 'Bologna', 'Venice', 'Genoa',
               'Palermo']),
    ('Portugal', ['Lisbon', 'Porto', 'Coimbra', 'Braga', 'Setúbal', 'Faro', 'Funchal']),
    ('Belgium', ['Brussels', 'Antwerp', 'Ghent', 'Bruges', 'Liège', 'Namur']),
    ('Austria', ['Vienna', 'Salzburg', 'Graz', 'Innsbruck', 'Linz'])
) AS countries (city_country, cities)
