-- The dashboard's country to region list.
SELECT * FROM (VALUES
  ('China', 'Asia'), ('India', 'Asia'), ('Japan', 'Asia'), ('South Korea', 'Asia'), ('Vietnam', 'Asia'),
  ('Thailand', 'Asia'), ('Malaysia', 'Asia'), ('Indonesia', 'Asia'), ('Philippines', 'Asia'),
  ('Singapore', 'Asia'), ('Taiwan', 'Asia'),
  ('Germany', 'Europe'), ('France', 'Europe'), ('Italy', 'Europe'), ('Spain', 'Europe'), ('UK', 'Europe'),
  ('Netherlands', 'Europe'), ('Belgium', 'Europe'), ('Poland', 'Europe'), ('Sweden', 'Europe'),
  ('Czech Republic', 'Europe'), ('Austria', 'Europe'), ('Switzerland', 'Europe'), ('Norway', 'Europe'),
  ('Denmark', 'Europe'), ('Finland', 'Europe'), ('Portugal', 'Europe'), ('Greece', 'Europe'),
  ('Ireland', 'Europe'), ('Hungary', 'Europe'), ('Romania', 'Europe'), ('Ukraine', 'Europe'),
  ('Russia', 'Europe'), ('Turkey', 'Europe'),
  ('USA', 'North America'), ('Canada', 'North America'), ('Mexico', 'North America'),
  ('Brazil', 'South America'), ('Argentina', 'South America'), ('Chile', 'South America'),
  ('Colombia', 'South America'), ('Peru', 'South America'),
  ('Saudi Arabia', 'Middle East & Africa'), ('Iran', 'Middle East & Africa'), ('UAE', 'Middle East & Africa'),
  ('Qatar', 'Middle East & Africa'), ('Kuwait', 'Middle East & Africa'), ('Iraq', 'Middle East & Africa'),
  ('Egypt', 'Middle East & Africa'), ('Algeria', 'Middle East & Africa'), ('South Africa', 'Middle East & Africa'),
  ('Kenya', 'Middle East & Africa'), ('Morocco', 'Middle East & Africa'), ('Tunisia', 'Middle East & Africa'),
  ('Nigeria', 'Middle East & Africa'), ('Ethiopia', 'Middle East & Africa'), ('Ghana', 'Middle East & Africa'),
  ('Australia', 'Oceania'), ('New Zealand', 'Oceania'),
  ('Kazakhstan', 'C.I.S.'), ('Azerbaijan', 'C.I.S.'), ('Uzbekistan', 'C.I.S.'), ('Belarus', 'C.I.S.'),
  ('Armenia', 'C.I.S.'), ('Georgia', 'C.I.S.'), ('Moldova', 'C.I.S.')
) AS t(country, region)
